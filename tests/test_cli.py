"""End-to-end tests that run jobs through the CLI against a shared directory."""

from tests.made_up import make_console_line, write_tables
from tracesift.cli import main


def test_monitor(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        console_lines=[
            make_console_line(2, 1, "ERR#7 here"),
            make_console_line(1, 0, "ok"),
            make_console_line(3, 2, "ok"),
        ],
    )
    source_args = ["--source", f"{data_dir}/console_lines.parquet", "--mode", "replay"]
    main(
        [
            "monitor",
            str(tmp_path),
            *source_args,
            "--group",
            "ops",
            "--marker",
            "ERR#",
            "--match",
            "substring",
        ]
    )
    assert (
        "".join(path.read_text() for path in sorted(tmp_path.glob("ops/text/*/*.txt")))
        == "ok\nERR#7 here\n"
    )
