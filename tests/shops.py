"""Small synthetic shop datasets for tests, including deliberately dirty data and malformed CSV."""

import random
from collections import defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cartcast.sources.deliveries import LAYOUTS
from cartcast.sources.schemas import TABLE_SCHEMAS

Tables = dict[str, list[tuple]]

NAN, INF = float("nan"), float("inf")
GUEST_USER_ID = 7


def write_part(folder: Path, name: str, rows: list[tuple], part: int = 0) -> None:
    """Write one Parquet part file to a table's directory."""
    schema = to_arrow_schema(TABLE_SCHEMAS[name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table_folder = folder / f"{name}.parquet"
    table_folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_folder / f"part-{part}.parquet"
    )


def write_tables(folder: Path, tables: Tables) -> str:
    """Write all input tables, creating an empty table for any that is not provided."""
    for name in TABLE_SCHEMAS:
        write_part(folder, name, tables.get(name, []))
    return str(folder)


def export_timestamp(hour: int) -> datetime:
    """Return a UTC export timestamp at the given hour of an arbitrary fixed date."""
    return datetime(2024, 3, 1, hour, tzinfo=UTC)


def worked_example() -> Tables:
    """Build twelve orders for three users, few enough to compute every feature by hand."""
    orders = [
        ((101, 1, "prior", 1, 0, 8, None), [4, 1]),
        ((102, 1, "prior", 2, 0, 9, 7.0), [1, 3]),
        ((103, 1, "prior", 3, 3, 10, 3.0), [1, 2]),
        ((104, 1, "prior", 4, 1, 11, 5.0), [1]),
        ((105, 1, "prior", 5, 5, 12, 4.0), [2, 1]),
        ((106, 1, "prior", 6, 4, 23, 6.0), [1, 2]),
        ((107, 1, "train", 7, 0, 1, 17.0), [1, 4, 5]),
        ((201, 2, "prior", 1, 2, 10, None), [2, 3]),
        ((202, 2, "prior", 2, 2, 12, 0.0), []),
        ((203, 2, "prior", 3, 2, 14, 0.0), [2]),
        ((204, 2, "test", 4, 2, 18, 0.0), []),
        ((301, 3, "test", 1, 6, 7, None), []),
    ]
    tables, seen = defaultdict(list), set()
    for order, cart in orders:
        order_id, user_id, split = order[:3]
        tables["user_orders"].append(order)
        for position, product in enumerate(cart, start=1):
            reordered = int((user_id, product) in seen)
            tables[f"{split}_lines"].append((order_id, product, position, reordered))
            seen.add((user_id, product))
    catalog = [(1, 10, 1), (2, 10, 1), (3, 20, 2), (4, 20, 2), (5, 30, 2)]
    tables["products"] = [
        (product, f"Item {product}", *category) for product, *category in catalog
    ]
    return tables


_PRODUCT_IDS = [*range(1, 31), 0, -5, 99_999, 100_000, 100_001, 2**40]
_PRODUCT_NAMES = [
    "Oats",
    "None",
    " Padded ",
    'Rice 9" Tray',
    "Figs, Dried",
    "Half\\Half",
    "抹茶",
    None,
]
_SCORES = [
    None,
    NAN,
    -1.0,
    100.0,
    0.0,
    -0.0,
    0.01,
    0.07,
    0.22,
    0.29,
    0.5,
    1 / 3,
    2 / 3,
    1.0,
]
_BAD_FIELDS = ["", "-3", "1.5", "12x", " 4", "9" * 20, "٣", '"7', 'a"b', '"a"b']


def _add_edge_case_user(
    rng: random.Random, tables: Tables, user_id: int, order_ids: list[int]
) -> None:
    num_orders = 120 if user_id == GUEST_USER_ID else rng.randint(1, 12)
    order_numbers = sorted(
        rng.sample(range(1, num_orders + rng.choice([1, 1, 3])), num_orders)
    )
    purchase_probs = {
        product: rng.choice([0.15, 0.85]) for product in rng.sample(_PRODUCT_IDS, 6)
    }
    for order_number in order_numbers:
        splits = ["prior"] * 20 + ["PRIOR", "prior ", "train"]
        if order_number == order_numbers[-1]:
            splits = ["train"] * 5 + ["test"] * 3 + ["Test", "prior"]
        order_id = order_ids.pop()
        split = rng.choice(splits)
        gap_days = (
            0.0
            if user_id == 3
            else rng.choice([None, NAN, INF, -0.0, 0.0, 2.5, 7.0, 7.0, 30.0])
        )
        dow_hour = rng.randint(0, 7), rng.choice([0, 1, 9, 23, 24])
        tables["user_orders"].append(
            (order_id, user_id, split, order_number, *dow_hour, gap_days)
        )
        cart = [
            product for product, prob in purchase_probs.items() if rng.random() < prob
        ]
        if split == "test" or rng.random() < 0.15:
            cart = []
        for product in cart:
            line = order_id, product, rng.randint(1, 5), rng.choice([0, 1, 1, 1, 2])
            lines = tables["train_lines" if split == "train" else "prior_lines"]
            lines += [line] * rng.choice([1] * 12 + [2, 9])


def _random_csv_line(rng: random.Random, values: list) -> str:
    fields = []
    for value in values:
        text = "" if value is None else str(value)
        if "," in text or '"' in text or rng.random() < 0.1:
            text = '"' + text.replace('"', '""') + '"'
        fields.append(rng.choice(_BAD_FIELDS) if rng.random() < 0.03 else text)
    return ",".join(rng.choice([fields] * 30 + [fields[1:], [*fields, ""], []]))


def _make_edge_case_csv(rng: random.Random, kind: str, order_ids: list[int]) -> str:
    choices = {
        "order_id": order_ids,
        "user_id": [1, 2, GUEST_USER_ID, 500],
        "eval_set": ["prior", "prior", "test", " Train"],
        "days_since_prior_order": [None, "3", "2.5", "007"],
        "product_id": [*_PRODUCT_IDS, 777],
        "product_name": _PRODUCT_NAMES,
        "aisle_id": [None, 1, 2],
        "reordered": [0, 1],
        "note": ["", "checked, by hand"],
    }
    header = [
        *LAYOUTS[kind].schema.names,
        *rng.choice([[], [], ["note"], ["order_id"]]),
    ]
    rng.shuffle(header)
    records = [
        [rng.choice(choices.get(name, range(1, 15))) for name in header]
        for _ in range(20)
    ]
    lines = [_random_csv_line(rng, values) for values in [header, *records, header]]
    newline = rng.choice(["\n", "\r\n"])
    return rng.choice(["", "\ufeff"]) + newline.join(lines) + rng.choice(["", newline])


def make_edge_case_tables(seed: int = 11) -> Tables:
    """Build tables with dirty data, extreme IDs and skew (a guest has a third of all orders)."""
    rng = random.Random(seed)
    tables = defaultdict(list)
    order_ids = rng.sample(range(2**33, 2**33 + 1000), 1000)
    for user_id in [*range(36), -3, -10, 2**62, -92_233_720_368_548]:
        _add_edge_case_user(rng, tables, user_id, order_ids)
    existing_ids = [order[0] for order in tables["user_orders"]]
    target_ids = [
        order[0] for order in tables["user_orders"] if order[2] in ("train", "test")
    ]
    for name in ("prior_lines", "train_lines"):
        tables[name] += [(order_ids.pop(), 1, 1, 1)] * 3
    tables["products"] = [
        (
            product,
            rng.choice([*_PRODUCT_NAMES, ""]),
            rng.choice([None, 0, 1, 2]),
            rng.choice([None, 1, 1]),
        )
        for product in [*_PRODUCT_IDS[3:], 555]
    ]
    tables["submission_template"] = [
        (order_id, None) for order_id in [*target_ids[::2], 1]
    ]
    for order_id in [*target_ids[3:], existing_ids[0], order_ids.pop()]:
        for product in rng.sample(_PRODUCT_IDS, rng.choice([1, 1, 2, 4, 6, 30])):
            scores = [
                rng.choice([rng.choice(_SCORES), rng.random() ** 3]) for _ in range(3)
            ]
            tables["model_scores"] += [(order_id, product, *scores)] * rng.choice(
                [1] * 9 + [2]
            )
    upsert_ids = [*rng.sample(existing_ids, 40), *order_ids[:10]]
    files = [
        (kind, _make_edge_case_csv(rng, kind, upsert_ids)) for kind in [*LAYOUTS] * 8
    ]
    files += [
        ("orders", None),
        ("orders", ""),
        ("products", "product_id\n"),
        ("Orders", "a\n1\n"),
    ]
    for file_id, (kind, text) in enumerate([*files, files[0]]):
        tables["csv_files"].append(
            (file_id, kind, export_timestamp(rng.randint(0, 3)), text)
        )
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def drop_held_out_labels(tables: Tables) -> Tables:
    """Return the tables without the train lines of held-out users (IDs divisible by ten)."""
    held_out_order_ids = {
        order[0] for order in tables["user_orders"] if order[1] % 10 == 0
    }
    train_lines = [
        line for line in tables["train_lines"] if line[0] not in held_out_order_ids
    ]
    return {**tables, "train_lines": train_lines}
