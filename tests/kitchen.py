"""A small synthetic dataset of edge cases. All data, including the corrupt text, is made up for tests.

It covers nulls, duplicates, ties, vectors that sum to zero, a score of exactly 0.6, and, in most
tables, a skewed key that holds a third of the rows.
"""

import csv
import io
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from stockpot.settings import DEFAULT_KEYWORDS

_random = random.Random(7)
_normal = np.random.default_rng(7).normal

CUISINES = (
    DEFAULT_KEYWORDS.split(", ") + ["leeks", "red wine", " minced"],
    [
        "flour",
        "eggs",
        "caster sugar",
        "vanilla",
        "bakers yeast",
        "crème fraîche",
        "cocoa",
        "milk",
    ],
    ["豆腐", "miso", "rice", "soy sauce", "🌶", "ginger", "Ｍiso", "nori", "ab"],
)
UNKNOWN_TOKENS = [
    "Bacon",
    " bacon",
    "[bacon",
    "‘bacon’",
    normalize("NFD", "crème fraîche"),
]
UNKNOWN_TOKENS += ["saffron", "a"]
START_TIME = datetime(2024, 3, 8, 22, tzinfo=UTC)
HEADER = "id,name,ingredients,steps,source"

_TIME = pa.timestamp("us", "UTC")
_TEXT = pa.string()
_ID = pa.int64()
_VECTOR = pa.list_(pa.float32())
_RAW_FIELDS = [(name, _TEXT) for name in HEADER.split(",")]
SCHEMAS = {
    "recipes_raw": _RAW_FIELDS,
    "recipe_files": [
        ("file_name", _TEXT),
        ("delivered_at", _TIME),
        ("csv_text", _TEXT),
    ],
    "recipe_catalog": [
        ("rec_id", _ID),
        *_RAW_FIELDS[:2],
        ("ingredients", pa.list_(_TEXT)),
        *_RAW_FIELDS[3:],
    ],
    "recipe_edits": [("edit_id", _ID), ("rec_id", _ID), ("edit_kind", _TEXT)]
    + [("edited_at", _TIME), ("received_at", _TIME), *_RAW_FIELDS],
    "keyword_requests": [
        ("request_id", _ID),
        ("session_id", _ID),
        ("requested_at", _TIME),
    ]
    + [("received_at", _TIME), ("keywords", _TEXT), ("max_results", pa.int32())],
    "recipe_selections": [
        ("selection_id", _ID),
        ("request_id", _ID),
        ("selected_at", _TIME),
    ]
    + [("received_at", _TIME), ("name", _TEXT)],
    "token_vectors": [("token", _TEXT), ("vector", _VECTOR)],
    "candidate_vectors": [("token", _TEXT), ("vector", _VECTOR)],
    "embeddings": [("vec_id", _ID), ("embedding", _VECTOR)],
}


def _make_model() -> dict[str, np.ndarray]:
    axes = np.eye(100)
    model = {"salt": _normal(size=100), "": _normal(size=100)}
    for cuisine in CUISINES:
        centroid = _normal(size=100)
        model |= {token: centroid + 1.2 * _normal(size=100) for token in cuisine}
    model["shallot"] = model["onion"]
    model |= {"east": axes[0], "west": -axes[0], "slope": 3 * axes[0] + 4 * axes[1]}
    # Adjacent vectors on this arc are similar, but its endpoints are not.
    model |= {
        f"arc {n}": np.cos(n / 4) * axes[2] + np.sin(n / 4) * axes[3] for n in range(7)
    }
    return {
        token: vector.astype(np.float32).astype(float)
        for token, vector in model.items()
    }


MODEL = _make_model()


def _tokens() -> list[str]:
    tokens = _random.choices(_random.choice(CUISINES), k=_random.randint(1, 6))
    return tokens + _random.sample(
        ["salt"] * 6 + ["", *UNKNOWN_TOKENS], _random.randint(0, 2)
    )


def _quote_tokens(tokens: list[str]) -> str:
    return ", ".join(f"'{token}'" for token in tokens)


def _make_raw_recipe() -> tuple:
    edge_cases = [
        "",
        "['salt', 'eggs']",
        "'a','b'",
        "'eggs', ",
        "'baker's yeast'",
        "bakers yeast",
    ]
    row = [
        _random.choice(["9", "10", "", "r-é", "r-z", str(_random.randrange(80))]),
        _random.choice(["Stew", "Cake", 'The "best" loaf', " Soup ", "🍲", "Ｚ"]),
        (
            _random.choice(edge_cases)
            if _random.random() < 0.2
            else _quote_tokens(_tokens())
        ),
        _random.choice(
            ["See video.", f"Stir, {_random.randrange(150)} times.", "Chop.\nFry."]
        )
        + _random.choice(["", f' Say "{_random.randrange(40)}".']),
        _random.choice(["a.example", "a.example", "b.example", "B.example", ""]),
    ]
    return tuple(None if _random.random() < 0.04 else value for value in row)


def _with_duplicates(rows: list[tuple]) -> list[tuple]:
    rows = rows + _random.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 2)
    return _random.sample(rows, len(rows))


def _to_csv(rows: list[tuple], line_terminator: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_terminator).writerows(
        [HEADER.split(","), *rows]
    )
    return buffer.getvalue()


def _make_files() -> list[tuple]:
    standard_csv = _to_csv([_make_raw_recipe() for _ in range(40)])
    csv_by_name = {
        "usual.csv": standard_csv,
        "same again/é 100%+*.csv": standard_csv,
        "_windows.csv": _to_csv(
            [_make_raw_recipe() for _ in range(30)], "\r\n"
        ).rstrip(),
        "7": f'{HEADER}\r1,"A\r\nB",salt,"\nx\r",s\r\n\n  \n{HEADER}\n'
        + '2,few\n3,b,c,d,e,many\n#4,"",,5"x,"\n"',
        "": HEADER,
        "reordered.csv": "id,name,steps,ingredients,source\n1,a,b,c,d\n",
        "late header.csv": f"\n{HEADER}\n1,a,b,c,d\n",
        "empty.csv": "",
    }
    return [(name, START_TIME, text) for name, text in csv_by_name.items()]


def _make_catalog() -> list[tuple]:
    token_lists = [_tokens() for _ in range(90)] + [
        ["bacon", "carrots", "onion", "salt"]
    ] * 55
    token_lists += [
        ["east", "west"],
        ["east", "west", "salt"],
        ["slope"],
        [""],
        ["saffron"],
        ["nowhere"],
    ]
    token_lists += [
        ["saffron", "far"],
        ["far", "farther"],
        ["onion", "shallot", "rice"],
        ["onion", "x"],
    ]
    token_lists += [
        ["onion"] * 3,
        sum(CUISINES, []) * 40 + [f"rare {n}" for n in range(300)],
    ]
    token_lists += [[f"arc {n}"] for n in (3, 0, 5, 1, 6, 2, 4)]
    _random.shuffle(token_lists)
    return [
        (
            3 * n + 2,
            str(n % 50),
            _random.choice(["Stew", f"Dish {n % 20}", "", 'a,"é" ']),
        )
        + (
            sorted(tokens),
            _random.choice(["See video.", f"Step {n}."]),
            f"site {n % 4}",
        )
        for n, tokens in enumerate(token_lists)
    ]


def _make_edits(catalog: list[tuple]) -> list[tuple]:
    rows = []
    for edit_id in range(120):
        target = _random.choice(catalog)
        rec_id = _random.choice([2, target[0], target[0], 1000 + edit_id % 15])
        recipe = (
            _make_raw_recipe()
            if edit_id % 5
            else (*target[1:3], _quote_tokens(target[3]), *target[4:])
        )
        edited_at = START_TIME + timedelta(hours=_random.randrange(4))
        edit_kind = "delete" if edit_id % 4 == 3 else "upsert"
        rows.append(
            (
                edit_id,
                rec_id,
                edit_kind,
                edited_at,
                edited_at + timedelta(days=edit_id % 3),
                *recipe,
            )
        )
    return _with_duplicates(rows)


def _make_requests() -> list[tuple]:
    queries = [
        None,
        "",
        "east",
        "west",
        "east, west",
        "truffle",
        "Bacon,ONION ,  red\twine",
    ]
    queries += [
        "bakon, eggz, 豆腐腐, b",
        "baker’s yeast",
        "'eggs', 'flour', ",
        "arc 3",
        ", ",
        None,
    ]
    queries += [", ".join(_tokens()) for _ in range(50)] + [DEFAULT_KEYWORDS] * 30
    rows = []
    for request_id, keywords in enumerate(queries):
        session_id = _random.choice(
            [1, 1, 1, None, 2, 3, 10 + request_id, 10 + request_id]
        )
        requested_at = START_TIME + timedelta(
            days=_random.randrange(6), minutes=30 * _random.randrange(7)
        )
        requested_at += timedelta(microseconds=_random.choice([0, 0, 0, 1]))
        delay = timedelta(
            hours=_random.choice([0, 2, 70]), microseconds=_random.randrange(2)
        )
        max_results = _random.choice([None, None, None, 0, -1, 1, 20, 2**31 - 1])
        if request_id < 13:
            session_id, max_results = 1000 + request_id, None
        rows.append(
            (
                request_id,
                session_id,
                requested_at,
                requested_at + delay,
                keywords,
                max_results,
            )
        )
    return _with_duplicates(rows[::-1])


def _make_selections(requests: list[tuple]) -> list[tuple]:
    rows = []
    for selection_id in range(120):
        request = _random.choice(requests)
        request_id = _random.choice([request[0]] * 8 + [None, 999])
        selected_at = request[2] + timedelta(minutes=_random.choice([-1, 0, 5, 30, 31]))
        name = _random.choice(["Stew", "stew", None, "", f"Dish {selection_id % 20}"])
        rows.append((selection_id, request_id, selected_at, selected_at, name))
    return _with_duplicates(rows)


def _candidates() -> list[tuple]:
    rotation = np.linalg.qr(_normal(size=(100, 100)))[0]
    rows = [
        (token, (v + 0.3 * _normal(size=100)) @ rotation) for token, v in MODEL.items()
    ][3:]
    rows += [
        ("saffron", _normal(size=100)),
        ("eggs", _normal(size=100)),
        (None, np.ones(100)),
    ]
    rows += [(None, None), ("milk", None), ("short", np.ones(99)), ("short", [])]
    rows += [
        ("zero", np.zeros(100)),
        ("signs", [0.0] * 99 + [1.0]),
        ("signs", [-0.0] * 99 + [1.0]),
    ]
    rows += [
        ("miso", [invalid_value] + [1.0] * 99)
        for invalid_value in (None, np.nan, np.inf, -np.inf)
    ]
    return _with_duplicates(rows)


def _make_embeddings() -> list[tuple]:
    vectors = [_normal(size=dim) for dim in [8] * 40 + [3] * 10 + [5]]
    vectors += [vectors[0]] * 25 + [4 * vectors[1]]
    vectors += [None, [], np.zeros(8), [1, None, 1], [1, np.nan, 1]]
    return list(enumerate(_random.sample(vectors, len(vectors))))


def _make_tables() -> dict[str, list[tuple]]:
    catalog = _make_catalog()
    requests = _make_requests()
    republished = [
        (*row[1:3], _quote_tokens(row[3]), f"Again {row[0]}.", row[5])
        for row in catalog[:9]
    ]
    return {
        "recipes_raw": _with_duplicates(
            [_make_raw_recipe() for _ in range(200)] + republished
        ),
        "recipe_files": _make_files(),
        "recipe_catalog": catalog,
        "recipe_edits": _make_edits(catalog),
        "keyword_requests": requests,
        "recipe_selections": _make_selections(requests),
        "token_vectors": list(MODEL.items()),
        "candidate_vectors": _candidates(),
        "embeddings": _make_embeddings(),
    }


TABLES = _make_tables()


def to_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(SCHEMAS[name])
    python_rows = (
        [v.tolist() if isinstance(v, np.ndarray) else v for v in row] for row in rows
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in python_rows], schema
    )


def write(folder: Path, **overrides: list[tuple]) -> str:
    """Write all tables to ``folder`` as Parquet, replacing the rows of any named in ``overrides``."""
    for name, rows in (TABLES | overrides).items():
        pq.write_table(to_table(name, rows), folder / f"{name}.parquet")
    return str(folder)
