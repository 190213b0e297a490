"""The command line, run in the tests' session."""

import pytest

from countermill.cli import COMMANDS, main
from countermill.schemas import COUNTER_FILE_SCHEMA
from countermill.sinks.versions import VersionedTable
from tests.support import to_csv_line, failing, make_counter_reading


@pytest.fixture
def minute_command(work, sheet, inbox) -> list[str]:
    (inbox / "counters.csv").write_text(
        to_csv_line(COUNTER_FILE_SCHEMA, make_counter_reading("2024-02-27", 2, 4))
    )
    places = [
        "--path",
        str(inbox),
        "--sheet",
        sheet,
        "--checkpoint",
        work.place("checkpoint"),
    ]
    return ["minute-kpis", "--table", work.table("kpis"), *places]


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit) as stop:
        main([command, "--help"])
    assert stop.value.code == 0 and f"countermill {command}" in capsys.readouterr().out


def test_a_failed_stream_fails_the_command(minute_command):
    with failing(VersionedTable, "upsert_groups"):
        main(minute_command)


def test_a_plan_is_run_by_name(work, capsys):
    main(["run", "--plan", "formula_sheet_validate", "--archive", work.folder])
    assert "repeated_id" in capsys.readouterr().out
