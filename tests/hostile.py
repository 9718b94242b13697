"""Generate small random tables with many ties, nulls, duplicates and conflicting values.

All data is synthetic, and the malformed lines and corrupt files are intentional.
"""

import datetime
import json
import math
import random

from tallyloom.plans.defaults import COMPETITION, SEASON
from tallyloom.sales.parsing import HEADER
from tallyloom.sensors.readings import MEASURES
from tests.rows import png, reading, side, write_tables

TEAMS = ["Ajo", "Bex", "Cyr", "Dun", "ajo", "Ajo ", "Éze", "Ａ", "\U0001f600", ""]
COMPETITIONS = [COMPETITION, COMPETITION, "Liga/Única=1", "", "x" * 300]
SEASONS = [SEASON, SEASON, SEASON, "2018-2019", "007"]
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
DST_TRANSITIONS = [1698541200, 1711846800]


class _FuzzRandom(random.Random):
    def maybe(self, value, null_rate=0.06):
        return None if self.random() < null_rate else value

    def mostly(self, value, edge_cases, edge_case_rate=0.12):
        return self.choice(edge_cases) if self.random() < edge_case_rate else value

    def with_copies(self, rows, hot_row):
        """Duplicate 10% of the rows, repeat ``hot_row`` to about a third of the total, and shuffle."""
        result = (
            rows + self.sample(rows, len(rows) // 10) + [hot_row] * (len(rows) // 2)
        )
        self.shuffle(result)
        return result


def write_adversarial_tables(output_dir, seed=1):
    """Write all input tables and return the directory. The PNG files encode the regular bitmaps."""
    rng = _FuzzRandom(seed)
    matches = [
        {
            "match_id": 2**40 + i,
            "competition": rng.maybe(rng.choice(COMPETITIONS)),
            "season": rng.maybe(rng.choice(SEASONS)),
            "home_team": rng.maybe(rng.choice(TEAMS)),
            "away_team": rng.maybe(rng.choice(TEAMS)),
        }
        for i in range(90)
    ]
    matches[7].update(
        competition=COMPETITION, season=SEASON, home_team="Ajo", away_team="Bex"
    )
    bitmaps = [_make_bitmap(rng, i) for i in range(40)]
    return write_tables(
        output_dir,
        match_events=_make_events(rng, matches[:-5], hot_match=matches[7]),
        match_sheets=[_make_match_sheet(rng, match) for match in matches[5:]],
        players=[_make_player(rng, player_id) for player_id in range(1, 58)],
        game_sales_lines=_make_sales_files(_make_sales_lines(rng)),
        image_bitmaps=bitmaps + _make_irregular_bitmaps(rng),
        image_files=_make_image_files(bitmaps),
        image_meta_lines=[{"line_text": line} for line in _make_metadata_lines(rng)],
        sensor_readings=_readings(rng),
    )


def _make_events(rng, matches, hot_match):
    def make_position():
        x, y = (
            rng.mostly(rng.randint(0, 100), [None, -1, 101, 100, 25, 0])
            for _ in range(2)
        )
        return rng.maybe({"x": x, "y": y})

    def make_tags(override_tags):
        default_tags = rng.choice(
            [["Accurate"]] * 4 + [["Not accurate"], ["Goal", "Accurate"]]
        )
        edge_case_tags = ["Goal", "Accurate", "Own goal", "accurate", "Accurate ", None]
        return rng.mostly(
            override_tags or default_tags,
            [None, rng.choices(edge_case_tags, k=rng.randint(0, 4))],
            0.3,
        )

    def make_event(event_id):
        match = rng.mostly(rng.choice(matches), [hot_match], 1 / 3)
        team = match[rng.choice(["home_team", "away_team"])]
        seconds = rng.choice([rng.uniform(0, 2900), 60.0 * rng.randint(0, 48)])
        return {
            **{name: rng.maybe(value, 0.01) for name, value in match.items()},
            "event_id": event_id,
            "match_id": match["match_id"],
            "event_type": rng.mostly(
                "Pass", ["Shot", "Shot", "Save attempt", "pass", None], 0.4
            ),
            "sub_event": rng.choice(["Simple", "simple", None]),
            "event_team": rng.mostly(team, [None, *TEAMS], 0.05),
            "event_player_id": rng.mostly(rng.randint(1, 60), [0, None]),
            "event_period": rng.mostly(rng.choice(["1H", "2H"]), ["ET", "2h", None]),
            "event_time": rng.mostly(
                seconds, [*NON_FINITE_VALUES, -1.0, -61.0, 0.0, 1e9]
            ),
            "tags": make_tags(
                match is hot_match and team == "Ajo" and ["Accurate", "Goal"]
            ),
            "start_position": make_position(),
            "end_position": make_position(),
            "delivery_date": rng.maybe(
                _date_from_offset(match["match_id"] % 3 + rng.randint(-2, -1)), 0.01
            ),
        }

    event_ids = [
        *range(-700, 1500),
        *range(2**62, 2**62 + 64 * 300, 64),
        2**63 - 1,
        -(2**63),
    ]
    events = list(map(make_event, event_ids))
    return rng.with_copies(
        events, next(e for e in events if e["tags"] == ["Accurate", "Goal"])
    )


def _date_from_offset(offset):
    return datetime.date(2018, 1, 1) + datetime.timedelta(offset)


def _make_match_sheet(rng, match):
    def make_team_data(team, player_pool):
        player_ids = [
            rng.mostly(player_id, [None, 0, 1, 31], 0.03)
            for player_id in rng.sample(player_pool, 15)
        ]
        minutes = [0, 30, 44, 45, 46, 80, 95, -1]
        field_pools = (player_ids[10:], player_ids[:13], minutes)
        substitutions = [
            rng.maybe([rng.maybe(rng.choice(pool), 0.1) for pool in field_pools], 0.3)
            for _ in range(3)
        ]
        team_name = rng.mostly(team, [None, "Ajo"], 0.05)
        return rng.maybe(
            side(
                team_name,
                rng.maybe(player_ids[:11]),
                rng.maybe(player_ids[11:]),
                substitutions,
            )
        )

    return {
        "match_id": match["match_id"],
        "competition": rng.maybe(match["competition"]),
        "season": rng.maybe(match["season"]),
        "round_id": rng.maybe(match["match_id"] % 2),
        "game_week": rng.maybe(rng.randint(-1, 5)),
        "match_date": rng.maybe(_date_from_offset(rng.randint(0, 9))),
        "match_status": rng.mostly("Played", ["played", "Postponed", None]),
        "home_team_data": make_team_data(match["home_team"], range(1, 31)),
        "away_team_data": make_team_data(match["away_team"], range(31, 61)),
    }


def _make_player(rng, player_id):
    return {
        "player_id": player_id,
        "first_name": rng.choice(["Ana", " Bo ", "", "李", None]),
        "last_name": rng.maybe("Quo"),
        "birth_area": rng.maybe("Nowhere"),
        "player_role": rng.choice(["Goalkeeper", "Forward", "forward", None]),
    }


def _make_sales_lines(rng):
    def make_line():
        amounts = ["0.1", "0.005", '"2"']
        edge_case_amounts = [
            "",
            "N/A",
            "0,42",
            "0.42m",
            "1e3",
            ".5",
            "5.",
            "+1",
            " 1",
            "NaN",
            "-0.25",
        ]
        edge_case_dates = [
            "",
            "TBA",
            "2009-02-30",
            "2009-2-3",
            "31.12.2009",
            "2009",
            "2009-01-01 ",
        ]
        date = f"{rng.choice([2005, 2006, 2010, 2015, 2016])}-{rng.choice(['01-01', '12-31'])}"
        fields = [
            rng.choice(
                ["Quest", '"Quest | II"', " padded ", "back\\", "#1", '""', "", "Öö ★"]
            ),
            "Box",
            rng.choice(["Action", "Sports", ""]),
            rng.choice(["Acme", "ACME", "Acme ", '"A | B"', "", "Zed", "Éa", "Yon"]),
            rng.mostly(date, edge_case_dates, 0.2),
            *(
                rng.mostly(rng.choice(amounts), edge_case_amounts, 0.4)
                for _ in range(5)
            ),
        ]
        return "|".join(rng.mostly(fields, [fields[:7], fields[:9], [*fields, ""]]))

    lines = [make_line() for _ in range(400)]
    edge_case_year_lines = [
        "a|||Up|1990-01-01|1||||",
        "a|||Down|1990-01-01|-1||||",
        "||| |1991-01-01|||||",
    ]
    return [
        HEADER,
        *lines,
        "",
        " ",
        HEADER,
        "|" * 9,
        "|" * 30_000,
        *edge_case_year_lines,
        *lines[:20],
    ]


def _make_sales_files(standard_lines):
    """Return line records, in reverse order, for one standard file and several with other headers."""
    short_header = "total_sales|release_date|copies|na_sales|publisher"
    files = {
        "usual.csv": [*standard_lines, HEADER[:43], HEADER + " "],
        "a/b = c%.csv": [
            "",
            short_header,
            "1|2016-02-29|7|2.5|Acme",
            short_header,
            '|TBA|-0|x|"A | B"',
            "1|2",
        ],
        "": [short_header],
        "twice.csv": [f"{short_header}|copies", "1|2016-02-29|7|2.5|Acme|8"],
        "lacking.csv": [
            "publisher|since|vast|none",
            f"Acme|2001-02-03|{2**63}|",
            "||1|",
        ],
        "blank.csv": ["", ""],
    }
    lines = [(name, line) for name, file_lines in files.items() for line in file_lines]
    return [
        {"line_id": line_id, "file_name": name, "line_text": line}
        for line_id, (name, line) in enumerate(lines)
    ][::-1]


def _make_bitmap(rng, index):
    blue = b"\xff\0\0\xff"
    yellow = b"\0\xff\xff\xff"
    black = b"\0\0\0\xff"
    presets = [
        blue * 6 + yellow * 4 + black * 2,
        blue * 8 + yellow * 4,
        bytes(48),
        black * 12,
    ]
    boundary_values = [0, 84, 85, 169, 170, 255]
    alphas = [0, 127, 128, 255, 255]
    palette = [
        bytes([*rng.choices(boundary_values, k=3), rng.choice(alphas)])
        for _ in range(6)
    ]
    data = (
        presets[index] if index < len(presets) else b"".join(rng.choices(palette, k=12))
    )
    return {
        "origin": f"{_make_image_key(index)}.png",
        "n_channels": 4,
        "pixel_data": data,
    }


def _make_image_key(index):
    return ["k", "_k", ".k", "k k", "k+%20", "kä:[*]", "k.v", "K"][index % 8] + str(
        index
    )


def _make_irregular_bitmaps(rng):
    shapes = [
        (4, 11),
        (5, 20),
        (3, 12),
        (1, 5),
        (4, 3),
        (4, 0),
        (0, 4),
        (-1, 0),
        (None, 8),
    ]
    return [
        {"origin": "elsewhere/none.png", "n_channels": 4, "pixel_data": None},
        *(
            {
                "origin": f"a.b/{i}/k8.png",
                "n_channels": n_channels,
                "pixel_data": rng.randbytes(size),
            }
            for i, (n_channels, size) in enumerate(shapes)
        ),
    ]


def _make_image_files(bitmaps):
    files = {bitmap["origin"]: png(bitmap["pixel_data"], width=4) for bitmap in bitmaps}
    corrupt_files = {
        "empty.png": b"",
        "text.png": b"no image",
        "cut.png": png(bytes(range(48)), 4)[:60],
    }
    return [
        {"file_name": name, "file_bytes": data}
        for name, data in (files | corrupt_files).items()
    ]


def _make_metadata_lines(rng):
    def make_line(index):
        record = {
            "image_key": _make_image_key(index),
            "annotation": rng.choice(
                ["flag: Finland", 'zé "q" \\', "\U0001f3b2", "Ａ", None]
            ),
            "group": rng.choice(["activities", "activities", "Activities", "", None]),
            "tags": rng.choice([["a"], 5, {"image_key": "inner"}]),
        }
        sampled_fields = {
            name: value
            for name, value in record.items()
            if index < 4 or rng.maybe(True)
        }
        return json.dumps(sampled_fields, ensure_ascii=rng.random() < 0.5)

    lines = [make_line(i) for i in [*range(4), *rng.choices(range(46), k=90)]]
    valid = '{"image_key": "k16", "annotation": "!"}'
    malformed = [
        valid[:-1],
        valid + " x",
        valid * 2,
        f"{valid},{valid}",
        f"[{valid}]",
        valid + "]",
    ]
    invalid_key_lines = [
        json.dumps({"image_key": key}) for key in (7, 0.5, True, ["k0"], {}, None)
    ]
    other_lines = [valid.replace('"', "'"), "", " ", "null", "7", "{}"]
    return [*lines, *lines[:5], *malformed, *invalid_key_lines, *other_lines]


def _readings(rng):
    timestamps = {
        start + 60 * minute + rng.mostly(0, [1, 30], 0.05)
        for start in [*DST_TRANSITIONS, 1685566800, 1704060000, 86_400 * 19_500, 0]
        for minute in range(-70, 70)
    }

    def make_measures(invalid_rate):
        return {
            name: rng.mostly(
                rng.randint(-9, 9) * 500.5, NON_FINITE_VALUES, invalid_rate
            )
            for name in MEASURES
        }

    rows = [
        reading(timestamp, site_id, **make_measures(invalid_rate))
        for site_id, sample_rate, invalid_rate in [
            (2**40, 0.9, 0.03),
            (2, 0.3, 0.45),
            (-3, 0.01, 1.0),
        ]
        for timestamp in sorted(timestamps)
        if rng.random() < sample_rate
    ]
    return rng.with_copies(rows, rows[0])
