"""Small edge-case tables. All names and malformed CSV lines are synthetic test data."""

import itertools
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = math.nan

PASSENGER_VALUES = {
    "pclass": [1, 2, 3, 3, 3, 11, -1, -7, None],
    "full_name": [
        "Ames, Master. Al",
        "Masters, Mrs. Em",
        "ford, master",
        'Gray, "Gil"',
        "",
        None,
    ],
    "sex": [
        "male",
        "female",
        "female",
        "Male",
        "female ",
        "",
        "Unknown",
        "fé`m.a'le\\",
        "😀",
        None,
    ],
    "age": [0.42, 12.0, 12.0, -0.5, 80.0, NAN, None],
    "sibsp": [0, 0, 1, 3, -1, -9, 49, None],
    "parch": [0, 0, 0, 1, 99, None],
    "ticket": ["A 1", "A 1", "A 1", "a 1", "A 1 ", "", "é", "e\u0301", None],
    "fare": [
        -12.5,
        -1.0,
        -0.25,
        -0.0,
        0,
        10.5,
        24,
        24.5,
        75,
        300,
        301,
        1500,
        NAN,
        None,
    ],
    "cabin": [None, "", "NA", "C1 C2"],
    "embarked": ["S", "s", None],
}

# The fields that follow the ID and label in a CSV line.
CSV_LINE_SUFFIXES = [
    '3,"Doe, Miss. Jo ""Jojo"", Jr",female,NA,0,0,T1,24.5,,S',
    '"1","""",male,"0.42","-1","007","N/A","nan","",""',
    "2, Master ,  male,1,0,0,#,7,NULL ,null",
    "2,\ufeffé😀\u2028\uffff\\,male,1,0,0,a\rb,7.25,\x00,Q\r",
    f'1,"{"long, "" name" * 3000}",female,30,1,1,T,100,,C',
    '3,"unclosed,male,1,0,0,T,7,,S',
    '3,mis"placed,male,1,0,0,T,7,,S',
    '3,"trailing" ,male,1,0,0,T,7,,S',
    '3,"",,,,,,,,"',
    "3,Short,male",
    "3,Extra,male,1,0,0,T,7,,S,",
    "3,Exponent,male,1e3,0,0,T,7,,S",
    "3,Point,male,1.,0,0,T,.5,,S",
    "3.0,Fraction,male,1,0,0,T,7,,S",
    "+3,Plus,male,1,0,0,T,7,,S",
    "3,Padded,male, 1,0,0,T,7,,S",
    "٣,Digits,male,1,0,0,T,7,,S",
    "1234567890123456789,Overlong,male,1,0,0,T,7,,S",
]

MODELS = [
    "logistic",
    "forest",
    "forest_b",
    "knn",
    "stack",
    "vote",
    "Forest",
    "",
    "a/b=%2F é",
    "01",
]

# Timestamps around the North American daylight saving gap and across a midnight boundary.
TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30) + timedelta(minutes=n)
    for n in (-151, -150, 0, 45, 9000)
]


def write_edge_case_tables(output_dir: Path) -> None:
    rng = random.Random(7)
    train_ids = [-(2**63), -5, 0, *range(10, 150), *range(2**53, 2**53 + 90), 2**63 - 1]
    tables = {
        "train_passengers": _passengers(rng, train_ids, {"survived": [0, 1]}),
        "test_passengers": _passengers(
            rng, range(500, 620), {}, pclass=[1, 3, 4], ticket=["A 1", "B", None]
        ),
        "train_csv_lines": _csv_lines(
            rng, ["0,", "1,"] * 4 + ['"1",', "01,", "2,", ",", "yes,"]
        ),
        "test_csv_lines": _csv_lines(rng, [""]),
        "saved_predictions": _random_table(
            rng,
            700,
            run_id=[1, 1, 1, 2, 2, *range(3, 9)],
            model=MODELS,
            passenger_id=[*train_ids[:7], 9],
            predicted=[0, 0, 1, 1, 2, -1, None],
            score=[0.0, -0.0, 0.1, 0.3, 0.3, 0.7, 1.0, 1.5, -0.2, math.inf, NAN, None],
            saved_at=TIMESTAMPS,
        ),
        "search_candidates": _candidates(rng),
        "fold_scores": _random_table(
            rng,
            1500,
            candidate_id=range(3, 66),
            fold=[-1, 0, 1, 2, 3, 4, 5],
            score=[0.1, 0.2, 0.3] * 8 + [NAN, None],
            logged_at=TIMESTAMPS,
        ),
        "boosting_rounds": _boosting_rounds(),
        "embeddings": _embeddings(rng),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _random_table(rng: random.Random, n_rows: int, **choices) -> pa.Table:
    return pa.table(
        {name: rng.choices(values, k=n_rows) for name, values in choices.items()}
    )


def _passengers(rng: random.Random, ids, label_choices: dict, **overrides) -> pa.Table:
    table = _random_table(
        rng, len(ids), **{**label_choices, **PASSENGER_VALUES, **overrides}
    )
    return table.add_column(0, "passenger_id", pa.array(ids))


def _csv_lines(rng: random.Random, labels: list[str]) -> pa.Table:
    ids = [*map(str, range(12)), '"3"', "-0", "", "NA", "PassengerId"]
    rows = []
    for file_name in ("b.csv", "B.csv", "é.csv"):
        suffixes = rng.choices(CSV_LINE_SUFFIXES[:5] * 5 + CSV_LINE_SUFFIXES, k=60)
        lines = [
            f"{rng.choice(ids)},{rng.choice(labels)}{suffix}" for suffix in suffixes
        ]
        lines += ["", " ", "\r"]
        ending = "\r" if file_name == "b.csv" else ""
        rows += [
            (file_name, line_no, line + ending)
            for line_no, line in enumerate(lines, start=1)
        ]
    rows.append(("empty-columns.csv", 2, f"1,{labels[0]},,,,,,,,,"))
    return pa.table(list(map(list, zip(*rows))), ["file_name", "line_no", "line_text"])


def _candidates(rng: random.Random) -> pa.Table:
    pairs = itertools.product(("c", "C", None), ("1", "2", None))
    entries = [
        None,
        *({"param": param, "setting": setting} for param, setting in pairs),
    ]
    param_lists = [None, [], *(rng.choices(entries, k=4) for _ in range(10))]
    table = _random_table(
        rng,
        60,
        run_id=[1, 2],
        model=["knn", "Knn"],
        stage=[1, 2, 5],
        params=param_lists,
    )
    return table.add_column(0, "candidate_id", pa.array(range(60)))


def _boosting_rounds() -> pa.Table:
    """Build runs that plateau for 49, 50 and 51 rounds, with and without a later improvement."""
    curves = [
        [0.6, 0.7, *[0.7] * n_plateau, *tail]
        for n_plateau in (49, 50, 51)
        for tail in ([], [0.9, 0.8])
    ]
    rows = [
        (run_id, 3 * step + 1, fold, 0.9 - fold / 100, auc + fold / 100)
        for run_id, curve in enumerate(curves)
        for step, auc in enumerate(curve)
        for fold in range(5)
    ]
    incomplete = [
        (run_id, 5, fold, 0.9, 0.99) for run_id in range(7) for fold in (0, 1, 2, 3, 7)
    ]
    failed = [(1, 5, 4, NAN, 0.99), (2, 5, 4, 0.9, None)]
    columns = map(list, zip(*rows, *rows[::7], *incomplete, *failed))
    return pa.table(
        list(columns), ["run_id", "round_no", "fold", "train_auc", "valid_auc"]
    )


def _embeddings(rng: random.Random) -> pa.Table:
    """Build tight clusters on a coarse grid so distances tie. A third of rows share one vector."""
    centroids = [[rng.randrange(-40, 40) for _ in range(64)] for _ in range(6)]
    vectors = [
        [x + rng.choice([0, 0, 0.5]) for x in rng.choice(centroids)] for _ in range(120)
    ]
    invalid_vectors = [None, [], [1.0] * 63]
    invalid_vectors += [
        [value, *[1.0] * 63] for value in (None, NAN, math.inf, -math.inf)
    ]
    vectors += [vectors[0]] * 60 + invalid_vectors
    rng.shuffle(vectors)
    return pa.table(
        {
            "vec_id": range(len(vectors)),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
            "label": pa.array(
                rng.choices([*range(10), None], k=len(vectors)), pa.int32()
            ),
        }
    )
