"""Test the CLI commands against a date-partitioned event log and a city CSV."""

from __future__ import annotations

import shlex

import pytest

from tests.builders import MELBOURNE, parse_utc, make_log_df, message, subscription
from tests.comparison import to_sorted_rows
from waymarts import cli
from waymarts.sources.events import write_log


@pytest.fixture(scope="module")
def locations(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("inputs")
    rows = [message(1, 1, "2022-04-30", MELBOURNE), message(1, 2), message(2, 3)]
    write_log(
        make_log_df(spark, [*rows, subscription(1, 5), subscription(2, 5)]),
        f"{folder}/log",
    )
    (folder / "geo.csv").write_text(
        "id;city;lat;lng\n1;Sydney;-33,9;151,2\n2;Melbourne;-38;145\n"
    )
    return f"--events {folder}/log --cities {folder}/geo.csv --separator ';'"


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command_line):
        args = cli.build_parser().parse_args(
            shlex.split(f"{command_line} --output {tmp_path}/out")
        )
        return to_sorted_rows(cli.run(spark, args))

    return run_command


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (
            "refresh --run-id 1",
            [("friend_mart", 1, 1, 2), ("user_mart", 2, 1, 3), ("zone_mart", 2, 2, 5)],
        ),
        (
            "user-mart --last-day 2022-04-30",
            [(1, "Melbourne", "Melbourne", 1, ["Melbourne"], None)],
        ),
        ("current-city --sample 0", []),
        (
            "zone-mart --event-types subscription --allowed-cities Melbourne",
            [(parse_utc("2022-04-25"), "Melbourne", 0, 0, 2, 0)],
        ),
        (
            "friend-mart --as-of 2022-06-01 --metric planar",
            [(1, 2, parse_utc("2022-06-01"), "Sydney", None)],
        ),
        (
            "deliver zone_mart --delivery-id may-1 --first-day 2022-05-01",
            [(parse_utc("2022-04-25"), "Sydney", 2, 0, 2, 0)],
        ),
        (
            "stream city_changes",
            [
                (
                    1,
                    "Melbourne",
                    "Sydney",
                    parse_utc("2022-04-30"),
                    parse_utc("2022-05-01 12:00"),
                )
            ],
        ),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_command_returns_expected_rows(run, locations, command, expected):
    assert run(f"{command} {locations}") == expected


def test_named_query_is_saved_and_previewed(run, data_dir, capsys):
    assert run(f"query contact_edges --tables {data_dir}/sf0.001 --show 2")
    assert "user_left" in capsys.readouterr().out
