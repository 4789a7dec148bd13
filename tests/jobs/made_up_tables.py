"""Small synthetic tables for the job tests. All data, including names, emails and malformed text, is fictitious.

Each table includes edge cases: nulls, NaN and infinity, duplicates, IDs across the 64-bit range, and a skewed key.
Tables used for model training are just large enough to reach the accuracy thresholds in the tests.
"""

from datetime import datetime, timedelta
from email.message import EmailMessage
from pathlib import Path
from zoneinfo import ZoneInfo

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from fitloom.plans.countries.wellbeing import INDICATORS
from fitloom.plans.districts.inputs import MEASURES

NULL_AND_NON_FINITE_VALUES = (None, np.nan, np.inf, -np.inf)
START = datetime(2024, 10, 18)


def ids(random, n: int) -> np.ndarray:
    return random.permutation(
        np.append(random.integers(-(2**62), 2**62, n - 3), [0, 2**63 - 1, -(2**63)])
    )


def inject_edge_cases(
    random, values, edge_cases=NULL_AND_NON_FINITE_VALUES, each: int = 2
) -> list:
    values = list(values)
    for index, value in zip(
        random.choice(len(values), each * len(edge_cases), replace=False),
        list(edge_cases) * each,
    ):
        values[index] = value
    return values


def add_duplicates(random, rows: list) -> list:
    rows = rows + [
        rows[index] for index in random.integers(len(rows), size=len(rows) // 20 + 2)
    ]
    return [rows[index] for index in random.permutation(len(rows))]


def to_arrow_table(rows: list[tuple], **types: pa.DataType) -> pa.Table:
    return pa.table(
        {
            name: pa.array(values, dtype)
            for (name, dtype), values in zip(types.items(), zip(*rows))
        }
    )


def districts(random, n: int = 5303) -> pa.Table:
    households = random.integers(50, 900, n).astype(float)
    income = random.gamma(4, 1, n).round(3)
    category = random.choice(
        ["<1H OCEAN", "INLAND", "NEAR BAY", "inland"], n, p=[0.5, 0.35, 0.1, 0.05]
    )
    rooms = (households * random.uniform(3, 7, n)).round()
    age = random.integers(1, 53, n).astype(float)
    value = (
        40_000 * income
        - 50_000 * (category == "INLAND")
        + 900 * age
        + random.normal(60_000, 15_000, n)
    ).round(-2)
    households[:3] = rooms[2:5] = 0
    measures = [
        random.uniform(-124, -114, n).round(2),
        random.uniform(32, 42, n).round(2),
        age,
        rooms,
    ]
    measures += [
        (rooms * random.uniform(0.1, 0.3, n)).round(),
        (households * random.uniform(2, 4, n)).round(),
    ]
    columns = {
        name: inject_edge_cases(random, x)
        for name, x in zip(MEASURES, [*measures, households, income, value])
    }
    return pa.table(
        {
            "district_id": ids(random, n),
            **columns,
            "ocean_proximity": inject_edge_cases(random, category, [None], 9),
        }
    )


COUNTRIES = [f"Land {number}" for number in range(60)] + [
    "Côte d'Essai",
    "land 1",
    "Åsk, Republic of",
]


def wellbeing(random) -> pa.Table:
    keys = [
        (
            country,
            code.upper(),
            "Life satisfaction" if code == "life_sat" else code,
            group,
        )
        for country in COUNTRIES[6:]
        for code in [*INDICATORS[:4], "unlisted"]
        for group in ("TOT", "MN", "WMN", "HGH", "LW")
        if random.random() < 0.9 and (code, group) != ("green", "LW")
    ]
    keys += keys[::23]
    rows = [
        (*key, value)
        for key, value in zip(
            keys,
            inject_edge_cases(random, random.uniform(3, 8, len(keys)).round(1), each=9),
        )
    ]
    key_types = dict.fromkeys(
        ["country", "indicator_code", "indicator_name", "inequality_code"], pa.string()
    )
    return to_arrow_table(
        add_duplicates(random, rows), **key_types, obs_value=pa.float64()
    )


def gdp_lines(random) -> pa.Table:
    gdp_values = [
        f"{1000 * value:,}" for value in random.integers(5, 40, len(COUNTRIES))
    ]
    original_lines = [
        f"{country}\ts\tu\tx\t\t{gdp}\t2013"
        for country, gdp in zip(COUNTRIES, gdp_values)
    ]
    revised_values = ["12,345.678", "n/a", "", "12.", "-5", "1e3", " 7", "N/A"]
    revised_lines = [
        f'{country}\t"s\tu\tx\tn\t{gdp}\t20131'
        for country, gdp in zip(COUNTRIES[5:], revised_values)
    ]
    revised_lines += [
        "",
        "A footer",
        "Land 9 \ts\tu\tx\t\t17\t",
        "Land 8\ts\tu\tx\t\t17\t2012\textra",
    ]
    header = "Country\tSubject\tUnits\tScale\tNotes\t2015\tEstimates Start After"
    rows = [
        (name, line_no, line.encode("latin-1"))
        for name, lines in (("b.tsv", revised_lines), ("a.tsv", original_lines))
        for line_no, line in enumerate([header, *lines], start=1)
    ]
    return to_arrow_table(
        rows, file_name=pa.string(), line_no=pa.int64(), raw_line=pa.binary()
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "NA",
    "null",
    ' a, "b" ',
    "back\\slash\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf\r",
    "007",
    "#é😀\t",
    '""',
]


def passengers(random, n: int = 900) -> pa.Table:
    sex = random.choice(["female", "male"], n)
    pclass = random.integers(1, 4, n)
    survived = ((sex == "female") ^ (random.random(n) < 0.08)).astype(int).tolist()[
        : n - 200
    ] + [None] * 200

    def make_int_array_with_nulls(values) -> pa.Array:
        return pa.array(inject_edge_cases(random, values, [None]), pa.int32())

    return pa.table(
        {
            "passenger_id": ids(random, n),
            "survived": pa.array(survived, pa.int32()),
            "pclass": make_int_array_with_nulls(pclass),
            "full_name": inject_edge_cases(
                random, [f"Person {number}" for number in range(n)], EDGE_CASE_TEXTS
            ),
            "sex": inject_edge_cases(random, sex, [None]),
            "age": inject_edge_cases(
                random, random.uniform(-1, 80, n).round(1), each=20
            ),
            "sibsp": make_int_array_with_nulls(random.choice([0, 1, 2, 10], n)),
            "parch": make_int_array_with_nulls(random.integers(0, 3, n)),
            "ticket": inject_edge_cases(
                random,
                [f"T {number}" for number in random.integers(0, 400, n)],
                EDGE_CASE_TEXTS,
            ),
            "fare": inject_edge_cases(
                random, (random.exponential(30, n) / pclass).round(0)
            ),
            "cabin": inject_edge_cases(random, [None] * n, EDGE_CASE_TEXTS, each=3),
            "embarked": inject_edge_cases(
                random, random.choice(["C", "Q", "S"], n - 1), [None]
            )
            + ["B"],
        }
    )


def digit_images(random, n: int = 1100) -> pa.Table:
    strokes = np.kron(random.random((10, 6, 6)) < 0.3, np.ones((4, 4)))
    templates = np.pad(strokes, ((0, 0), (2, 2), (2, 2))).reshape(10, -1)
    labels = random.integers(0, 10, n)
    intensities = random.integers(150, 256, (n, 784)) * (random.random((n, 784)) < 0.97)
    pixels = (templates[labels] * intensities).astype(np.int16)
    pixels[:3], pixels[3:40], labels[3:40] = 0, pixels[40], labels[40]
    return pa.table(
        {
            "image_id": ids(random, n),
            "usage_set": random.choice(["train", "test"], n, p=[0.8, 0.2]),
            "label": pa.array(
                inject_edge_cases(random, labels, [None], each=12), pa.int32()
            ),
            "pixels": pa.array(list(pixels), pa.list_(pa.int16())),
        }
    )


def net_weights(random) -> pa.Table:
    shapes = {
        "logits/kernel": (100, 10),
        "logits/bias": (10,),
        "conv/kernel": (8, 8, 32),
        "conv/bias": (32,),
    }
    for layer, shape in (("dense1", (784, 300)), ("dense2", (300, 100))):
        shapes |= {
            f"{layer}/{param}": shape[1:]
            for param in ("bias", "mean", "variance", "gamma", "beta")
        }
        shapes[f"{layer}/kernel"] = shape
    for gate in "basic/h lstm/i lstm/f lstm/o lstm/g gru/z gru/r gru/g".split():
        shapes |= {f"{gate}/wx": (4, 5), f"{gate}/wh": (5, 5), f"{gate}/bias": (5,)}
    rows = []
    for name, shape in shapes.items():
        is_scale = name.endswith(("variance", "gamma"))
        values = (
            random.uniform(0.5, 1.5, shape)
            if is_scale
            else random.normal(0, shape[0] ** -0.5, shape)
        )
        rows.append((name, shape, values.astype(np.float32).ravel()))
    return to_arrow_table(
        rows,
        tensor_name=pa.string(),
        dims=pa.list_(pa.int32()),
        weights=pa.list_(pa.float32()),
    )


def mail_files(random, n: int = 2600) -> pa.Table:
    words = {
        "spam": "winning prizes free http://offer.example/x 100",
        "ham": "meeting notes attached café agenda",
    }
    rows = []
    for index, mail_id in enumerate(ids(random, n)):
        folder = "spam" if index % 3 == 0 else "ham"
        body = " ".join(random.choice(f"{words[folder]} the and of you".split(), 25))
        message = EmailMessage()
        message["Subject"] = f"Número {index}"
        message.set_content(
            *((f"<p>{body}</p>", "html") if index % 4 == 0 else (body,))
        )
        if index % 5 == 0:
            message.add_attachment(b"\x00\xff", "application", "octet-stream")
        content = {
            1: b"",
            2: b"\xff\xfe\x00 not mail",
            5: message.as_bytes()[:-60],
        }.get(index, message.as_bytes())
        rows.append(
            (
                mail_id,
                folder,
                "index" if index in (6, 7) else f"{index:05d}.{'a' * 16}",
                content,
            )
        )
    return to_arrow_table(
        rows,
        mail_id=pa.int64(),
        folder=pa.string(),
        file_name=pa.string(),
        raw_bytes=pa.binary(),
    )


def readings(random) -> pa.Table:
    stations = [
        ("UTC", START, np.sort(random.uniform(0, 5 * 1440, 1500))),
        ("Europe/Paris", datetime(2024, 10, 25), np.arange(0, 4 * 1440, 20)),
        (
            "America/New_York",
            datetime(2024, 11, 2),
            np.delete(np.arange(0, 4 * 1440, 60), range(45, 58)),
        ),
        ("Europe/Paris", datetime(2024, 10, 27), np.array([10, 30, 200])),
        ("Australia/Sydney", datetime(2024, 10, 5), np.arange(0, 2 * 1440, 30)),
        ("Asia/Kolkata", START, np.array([7])),
    ]
    rows = []
    for station_id, (zone, start_time, minutes) in zip(
        ids(random, len(stations)), stations
    ):
        for minute in minutes.tolist():
            utc_time = start_time + timedelta(minutes=minute)
            local_time = (
                utc_time.replace(tzinfo=ZoneInfo("UTC"))
                .astimezone(ZoneInfo(zone))
                .replace(tzinfo=None)
            )
            rows.append(
                [
                    station_id,
                    zone,
                    local_time,
                    round(6 + 9 * np.sin(minute / 229) + random.normal(), 1),
                    utc_time,
                ]
            )
    for value, index in zip(NULL_AND_NON_FINITE_VALUES, (3, 9, 200, 1540)):
        rows[index][3] = value
    for zone, local_time in (
        ("Australia/Sydney", datetime(2024, 10, 6, 2, 30)),
        (None, START),
        ("+02:00", START),
        ("UTC", None),
    ):
        rows.append([77, zone, local_time, 0.0, START])
    types = {
        "station_id": pa.int64(),
        "time_zone": pa.string(),
        "local_time": pa.timestamp("us"),
    }
    rows = add_duplicates(random, [(2**40 + 3 * i, *row) for i, row in enumerate(rows)])
    return to_arrow_table(
        rows,
        reading_id=pa.int64(),
        **types,
        temperature=pa.float64(),
        received_at=pa.timestamp("us"),
    )


def agent_moves(random) -> pa.Table:
    rows, states = [], ids(random, 14)
    for episode, length in zip(ids(random, 40), [1300, 1, *random.integers(2, 60, 38)]):
        policy = random.choice(["bold", "timid", None], p=[0.6, 0.3, 0.1])
        state = random.choice(states[:12])
        for step in np.sort(random.choice(length + 5, length, replace=False)).tolist():
            next_state = states[0] if random.random() < 0.35 else random.choice(states)
            reward = random.choice(
                [0.0, 1.0, -2.5, 10.0, *NULL_AND_NON_FINITE_VALUES],
                p=[0.24] * 4 + [0.01] * 4,
            )
            gradient = {
                3: None,
                4: [1.0],
                7: [1.0, None, 0.0, 0.0],
                8: [np.nan] * 4,
            }.get(step, random.normal(2 * (policy == "bold") - 1, size=4).tolist())
            logged_at = START + timedelta(seconds=int(random.integers(900)))
            continues = float(random.random() < 0.95)
            rows.append(
                (
                    episode,
                    step,
                    policy,
                    state,
                    random.integers(3),
                    reward,
                    next_state,
                    continues,
                    gradient,
                    logged_at,
                )
            )
            state = next_state if next_state in states[:12] else states[1]
    return to_arrow_table(
        add_duplicates(random, rows),
        episode_id=pa.int64(),
        step_no=pa.int64(),
        policy_name=pa.string(),
        state_id=pa.int64(),
        action_code=pa.int32(),
        reward=pa.float64(),
        next_state_id=pa.int64(),
        continues=pa.float64(),
        gradient=pa.list_(pa.float32()),
        logged_at=pa.timestamp("us"),
    )


def game_frames(random) -> pa.Table:
    sizes = {
        (-1, 0): 100_800,
        (-1, 1): 100_800,
        (-1, 4): 100_800,
        (-1, 9): 100_800,
        (-1, 12): 500,
        (2**62, 3): 100_800,
        (5, 0): 0,
    }
    rows = [(*key, random.bytes(size)) for key, size in sizes.items()]
    return to_arrow_table(
        rows + rows[1:3], game_id=pa.int64(), frame_no=pa.int64(), rgb=pa.binary()
    )


def shape_points(random, n_moons: int = 2600, n_roll: int = 1000) -> pa.Table:
    labels = random.integers(0, 2, n_moons)
    angle = random.uniform(0, np.pi, n_moons)
    moons = np.column_stack(
        [
            labels + (1 - 2 * labels) * np.cos(angle),
            labels / 2 + (1 - 2 * labels) * np.sin(angle),
        ]
    )
    moons = (moons + random.normal(0, 0.15, moons.shape)).round(4)
    theta = random.uniform(1.5 * np.pi, 4.5 * np.pi, n_roll)
    roll = np.column_stack(
        [theta * np.cos(theta), random.uniform(0, 21, n_roll), theta * np.sin(theta)]
    ).round(4)
    roll[:3], roll[10:24], theta[:3], theta[10:24] = (
        roll[3],
        roll[24],
        theta[3],
        theta[24],
    )
    return pa.table(
        {
            "point_id": ids(random, n_moons + n_roll),
            "shape": ["moons"] * n_moons + ["roll"] * n_roll,
            "x1": inject_edge_cases(random, [*moons[:, 0], *roll[:, 0]]),
            "x2": inject_edge_cases(random, [*moons[:, 1], *roll[:, 1]]),
            "x3": [None] * n_moons + inject_edge_cases(random, roll[:, 2]),
            "label": pa.array(
                inject_edge_cases(
                    random, [*labels, *(theta > 6.9).astype(int)], [None], each=15
                ),
                pa.int32(),
            ),
        }
    )


def record_lines(random) -> pa.Table:
    edge_cases = [
        "",
        ",,",
        " 1. , .5 ,+3",
        "2.50e-01,,",
        "1,2",
        "1,2,3,4",
        "NaN,1,0",
        "1e999,1,0",
        "1,2,0.5",
        "1,2,2147483648",
    ]
    edge_cases += [
        "1,2,-2147483648",
        '"1",2,0',
        "x1, x2 , target",
        "1\t,2,0",
        "1d,2,0",
        ".,2,0",
    ]
    files = {
        f"part{n}.csv": [f"{x:.3f},{n},{int(x > 0)}" for x in random.normal(size=151)]
        for n in range(3)
    }
    rows = [
        (name, line_no, line)
        for name, lines in {**files, "odd.csv": edge_cases, "empty.csv": []}.items()
        for line_no, line in enumerate(["x1, x2 , target", *lines], start=1)
    ]
    return to_arrow_table(
        add_duplicates(random, rows),
        file_name=pa.string(),
        line_no=pa.int64(),
        raw_line=pa.string(),
    )


def embeddings(random, n: int = 300) -> pa.Table:
    vectors = random.normal(0, 0.3, (n, 64))
    vectors[0], vectors[1:14], vectors[20, 30] = 0, vectors[14], 800
    edge_cases = [
        None,
        [],
        [1.0] * 63,
        [np.nan] * 64,
        [None] + [1.0] * 63,
        [np.inf] * 64,
    ]
    return pa.table(
        {
            "vec_id": ids(random, n),
            "embedding": pa.array(
                vectors.tolist()[: -len(edge_cases)] + edge_cases,
                pa.list_(pa.float32()),
            ),
            "label": pa.array(
                [42]
                + inject_edge_cases(
                    random, random.choice([0, 0, 0, 3, 9], n - 1), [None, -1]
                ),
                pa.int32(),
            ),
        }
    )


def documents(random, n: int = 200) -> pa.Table:
    words = {
        lang: [
            f"{stem}{lang}{suffix}"
            for stem in "bcdfghjklm"
            for suffix in ("", "ing", "ations")
        ]
        for lang in ("en", "de")
    }
    langs = random.choice(list(words), n)
    texts = [
        " ".join(random.choice(words[lang], random.integers(200, 400)))
        for lang in langs
    ]
    edge_cases = [
        None,
        "",
        " \t\n",
        "one",
        "two words",
        "See HTTPS://x.example/a?b=1\xa0c now: 3.14, a1b 2.5E3 ÉTÉ_x\vUNK!",
        "the " * 2000,
    ]
    return pa.table(
        {
            "doc_id": ids(random, n),
            "text": edge_cases + texts[len(edge_cases) :],
            "lang": langs,
        }
    )


def pages(random) -> pa.Table:
    markup = [
        None,
        "",
        "<HEAD id=1>\n<title>x</title></Head><A\nhref='y'>link</a> &amp;lt; &eacute;&#8364;&#x41;&bogus; &amp",
        "<header>kept</header><abbr>a</abbr> \xa0\n \r\n\n  text <script>1</script> 1 < 2 <b",
        "<head>never closed <a href",
    ]
    return pa.table({"page_id": ids(random, len(markup)), "html": markup})


def events(random, n: int = 1200) -> pa.Table:
    user_ids = inject_edge_cases(
        random, random.choice([1, 1, 1, 1, 2, 3, 2**60, *range(10, 30)], n), [None]
    )
    timestamps = inject_edge_cases(
        random,
        [
            START + timedelta(minutes=int(minute))
            for minute in random.integers(0, 400, n)
        ],
        [None],
    )
    rows = list(
        zip(
            random.integers(0, n, n),
            timestamps,
            user_ids,
            inject_edge_cases(random, random.integers(0, 60, n).astype(float)),
        )
    )
    return to_arrow_table(
        add_duplicates(random, rows),
        event_id=pa.int64(),
        ts=pa.timestamp("us"),
        user_id=pa.int64(),
        value=pa.float64(),
    )


def _make_party_columns(random, prefix: str, key: str, n: int) -> dict:
    return {
        f"{prefix}_{key}": np.arange(n),
        f"{prefix}_name": inject_edge_cases(
            random,
            [f"Party {number}" for number in range(n)],
            [None, "  é😀 x\t ", ""],
            each=1,
        ),
        f"{prefix}_nationkey": pa.array(
            inject_edge_cases(random, random.integers(0, 4, n), [None]), pa.int32()
        ),
        f"{prefix}_acctbal": inject_edge_cases(
            random, random.normal(0, 500, n).round(2), each=1
        ),
    }


def customer(random) -> pa.Table:
    return pa.table(
        {
            **_make_party_columns(random, "c", "custkey", 60),
            "c_mktsegment": inject_edge_cases(random, ["CARS"] * 60, [None]),
        }
    )


def supplier(random) -> pa.Table:
    return pa.table(_make_party_columns(random, "s", "suppkey", 12))


def nation(_) -> pa.Table:
    return to_arrow_table(
        [(0, "NORTH"), (1, "SOUTH"), (2, "EAST")],
        n_nationkey=pa.int32(),
        n_name=pa.string(),
    )


def orders(random, n: int = 300) -> pa.Table:
    days = random.choice([*range(200), *range(300, 900)], n).tolist()
    return pa.table(
        {
            "o_orderkey": ids(random, n),
            "o_custkey": inject_edge_cases(
                random, random.choice([3] * 20 + [*range(30, 70)], n), [None]
            ),
            "o_totalprice": inject_edge_cases(
                random, random.uniform(1, 900, n).round(2)
            ),
            "o_orderdate": inject_edge_cases(
                random,
                [datetime(1969, 3, 31, 23, 30) + timedelta(days=day) for day in days],
                [None],
            ),
        }
    )


def lineitem(random, n: int = 900) -> pa.Table:
    order_keys = random.choice([7] * 100 + [*range(200)], n)
    part_keys = inject_edge_cases(random, random.choice(ids(random, 50), n), [None])
    rows = list(
        zip(
            order_keys,
            part_keys,
            inject_edge_cases(random, random.integers(-2, 9, n).astype(float)),
        )
    )
    return to_arrow_table(
        add_duplicates(random, rows),
        l_orderkey=pa.int64(),
        l_partkey=pa.int64(),
        l_quantity=pa.float64(),
    )


TABLE_BUILDERS = (
    *(
        districts,
        wellbeing,
        gdp_lines,
        passengers,
        digit_images,
        net_weights,
        mail_files,
        readings,
        agent_moves,
    ),
    *(game_frames, shape_points, record_lines, embeddings, documents, pages, events),
    *(customer, supplier, nation, orders, lineitem),
)


def write_tables(output_dir: Path) -> str:
    """Write every table to ``output_dir`` as Parquet and return the directory path."""
    for builder in TABLE_BUILDERS:
        pq.write_table(
            builder(np.random.default_rng(7)),
            output_dir / f"{builder.__name__}.parquet",
        )
    return str(output_dir)
