"""Small synthetic input tables for tests."""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tastesync.sources import schemas

DIMENSION = 64


def write_tables(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write every input table to ``folder``. Omitted tables are empty, omitted fields null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in schemas.INPUT_SCHEMAS.items():
        arrow_table = pa.Table.from_pylist(
            list(tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, folder / f"{name}.parquet")
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def embedding(*leading_values: float) -> list[float]:
    """Return the given values as a vector zero-padded to ``DIMENSION``."""
    return [*map(float, leading_values), *[0.0] * (DIMENSION - len(leading_values))]


def interaction(
    user_id, item_id, point=None, created=datetime(2025, 2, 1), received=None
) -> dict:
    timestamps = dict(created_at=created, received_at=received or created)
    return dict(user_id=user_id, item_id=item_id, point_id=point, **timestamps)


def vector(namespace: str, point: str, values: Sequence[float], **metadata) -> dict:
    return dict(
        namespace=namespace, id=point, embedding=list(values), metadata=metadata or None
    )


def ppm(width: int, height: int, pixels: bytes) -> bytes:
    return b"P6\n%d %d\n255\n" % (width, height) + pixels


def edge_case_tables() -> dict[str, list[dict]]:
    """Return tables with one row for each rule of the item sync and the query feed."""

    def make_query(
        day: int, user_id: str, image_url: str | None, text: str | None
    ) -> dict:
        timestamps = dict.fromkeys(
            ("created_at", "received_at"), datetime(2025, 1, day)
        )
        return dict(
            id=f"q{day}", user_id=user_id, image_url=image_url, text=text, **timestamps
        )

    points = [
        ("top", "pa", "LA"),
        ("shoe", "pb", "LB"),
        ("top", "pc", "LC"),
        ("top", "pd", "LD"),
    ]
    points += [("shoe", "pe", "LE"), ("top", "pf", ""), ("top", "pg", "LA")]
    points += [("top", "p23", "L23"), ("top", "p3", "L3")]
    return dict(
        click_out=[
            interaction("u1", "a", "pa"),
            interaction("u1", "a", "pa"),  # duplicate
            interaction("u1", "b", None),  # null point ID
            interaction("u1", "x", "px"),  # not in the catalog
            interaction("u1", "c", "pc"),  # in the ledger
            interaction("u1", "d", "pd"),  # only in the serving table
            interaction("u2", "e", "pe"),  # vector is in a different namespace
            interaction("u3", "f", "pf"),  # vector has an empty listing ID
            interaction(
                "1", "23", "p23"
            ),  # collides with the next row when IDs are concatenated
            interaction("12", "3", "p3"),
            interaction(None, "a", "pa"),
        ],
        saved=[
            interaction("u1", "a", "pa"),  # the click takes precedence
            interaction("u1", "b", "pb"),  # a second category for the same user
            interaction("u1", "g", "pg"),  # the same listing as item a
            interaction("u1", "", "pa"),
        ],
        item_catalog=[
            dict(id=item, category_type="shoe" if item == "b" else "top")
            for item in (*"abcdefg", "23", "3")
        ],
        item_vectors=[
            vector(namespace, point, embedding(index, 1), listing_id=listing)
            for index, (namespace, point, listing) in enumerate(points, 1)
        ],
        user_vectors=[
            vector("u1", "pc", embedding(3, 1), listing_id="LC", item_id="c")
        ],
        ledger=[
            dict(id="pc", user_id="u1", item_id="c", listing_id="LC"),
            dict(id="v3", user_id="u1", query_id="q3"),
        ],
        serving=[dict(user_id="u1", item_id="d", point_id="pd")],
        search_queries=[
            make_query(1, "u1", "i1", "red wool winter coat"),
            make_query(
                2, "u1", "i1", "red wool winter coat"
            ),  # selected, as q3 is in the ledger
            make_query(3, "u1", "i1", "red wool winter coat"),
            make_query(4, "u1", None, " blue  denim jacket "),  # exactly three words
            make_query(5, "u2", None, "thin white linen top"),
            make_query(6, "u2", "i2", None),
            make_query(7, None, None, "thin white linen top"),
        ],
        encoder_weights=[dict(token="red", weights=embedding(4))],
    )


def awkward_tables(seed: int) -> dict[str, list[dict]]:
    """Generate low-cardinality random tables with many ties, duplicates, nulls and shared keys."""
    rng = random.Random(seed)
    users = [
        "1",
        "12",
        "u",
        "U",
        " u",
        "é",
        "ｗ",
        "\U0001f457",
        "guest",
        "guest",
        "guest",
    ]
    items = ["3", "23", "1", "u", *(f"i{n}" for n in range(26))]
    points = [f"p{n}" for n in range(22)]
    listings = [f"L{n}" for n in range(24)]
    categories = ["top", "shoe", "bag"]
    urls = [f"https://shop.example/{n}.ppm" for n in range(20)]
    texts = [
        "red wool winter coat",
        "RED wool\twinter\nCOAT",
        " blue  denim jacket ",
        "BÉRET\xa0wool\u3000red\x1fcoat\x85unknown",
        "red\u200bwool winter coat",
        'a "quoted" \\ coat, red',
        " \t ",
        "wool " * 76 + "red coat coat",
    ]
    # Include offsets at, and one microsecond past, the jobs' 30-minute and one-day thresholds.
    offsets = [
        timedelta(minutes=m) for m in (0, 0, 10, 30, 60, 95, 24 * 60, 24 * 60 + 30)
    ]
    offsets += [
        timedelta(minutes=30, microseconds=1),
        timedelta(days=1, microseconds=1),
    ]
    days = [
        datetime(2025, 1, 6),
        datetime(2025, 1, 31),
        datetime(2025, 2, 1, 5, 30, 0, 120000),
    ]
    days += [datetime(2025, 2, 8), datetime(2025, 2, 14), datetime(2025, 2, 28)]

    def pick(values: Sequence, blank_rate: float = 0.1):
        return (
            rng.choice([None, ""]) if rng.random() < blank_rate else rng.choice(values)
        )

    def random_time(null_rate: float = 0.1) -> datetime | None:
        return (
            None if rng.random() < null_rate else rng.choice(days) + rng.choice(offsets)
        )

    def random_received_at(created: datetime | None) -> datetime:
        delays = [timedelta(0)] * 4 + offsets + [timedelta(days=9), timedelta(days=-20)]
        return (created or random_time(0)) + rng.choice(delays)

    def random_embedding() -> list[float]:
        return [rng.randint(-512, 512) / 1024 for _ in range(DIMENSION)]

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 6)
        return rng.sample(rows, len(rows))

    def make_interactions(count: int) -> list[dict]:
        rows = []
        for created in (random_time() for _ in range(count)):
            ids = pick(users), pick(items[:6] * 4 + items), pick(points, 0.2)
            n_copies = rng.choice([1, 1, 1, 2])
            rows += [
                interaction(*ids, created, random_received_at(created))
                for _ in range(n_copies)
            ]
        return add_duplicates(rows)

    def make_queries(pin_column: str) -> list[dict]:
        rows_by_key = {}
        for created in (random_time() for _ in range(150)):
            row = dict(
                id=f"q{rng.randrange(60)}", user_id=pick(users), text=pick(texts)
            )
            row |= {pin_column: pick(urls[:2] * 12 + urls, 0.6)}
            row |= dict(created_at=created, received_at=random_received_at(created))
            rows_by_key[row["id"], row["user_id"]] = row
        return add_duplicates(list(rows_by_key.values()))

    shared_embeddings = [random_embedding(), random_embedding(), embedding()]

    def make_vectors(
        namespaces: Sequence[str], fraction: float, **extra_fields
    ) -> list[dict]:
        rows = []
        for namespace in dict.fromkeys(namespaces):
            for point in rng.sample([*points[:-4], ""], int(len(points) * fraction)):
                metadata = dict(
                    listing_id=pick(listings[:16], 0.2), title=pick(texts), price=9.5
                )
                metadata |= dict(created_at=random_time(), updated_at=random_time(0.5))
                metadata |= {
                    name: pick(choices, 0.4) for name, choices in extra_fields.items()
                }
                values = (
                    rng.choice(shared_embeddings)
                    if rng.random() < 0.3
                    else random_embedding()
                )
                rows.append(vector(namespace, point, values, **metadata))
                if rng.random() < 0.05:
                    rows[-1]["metadata"] = None
        return rows

    sink_users = [*users, "", "quiet"]
    query_ids = [f"q{n}" for n in range(60)]
    bodies = [ppm(2, 1, b"\n \t\xc8\n@"), b"P6\n02 1\n255\n" + bytes(6)]
    bodies += [ppm(2, 3, rng.randbytes(18)) for _ in range(8)]
    bodies += [
        ppm(2, 2, bytes(11)),
        ppm(1, 1, bytes(4)),
        ppm(0, 0, b""),
        b"<html>",
        b"",
        None,
    ]
    responses = [(200, body) for body in bodies] + [
        (404, bodies[0]),
        (None, bodies[0]),
        (503, None),
    ]
    tokens = [
        "red",
        "wool",
        "coat",
        "béret",
        "jacket",
        "rgb 0 0 0",
        "rgb 3 0 1",
        "rgb 1 2 3",
    ]

    return dict(
        click_out=make_interactions(420),
        saved=make_interactions(200),
        search_queries=make_queries("image_url"),
        pin_queries=make_queries("pin_id"),
        item_catalog=add_duplicates(
            [
                dict(
                    id=pick(items),
                    category_type=pick(categories, 0.2),
                    listing_id=pick(listings),
                )
                | dict(
                    title=pick(texts),
                    image_location=pick(urls),
                    created_at=random_time(),
                )
                for _ in range(50)
            ]
        ),
        item_vectors=make_vectors([*categories, ""], 0.6),
        user_vectors=make_vectors(
            sink_users, 0.4, item_id=items, query_id=[None, None, "q1"], text=texts
        ),
        ledger=add_duplicates(
            [
                dict(
                    id=pick(points), created_at=random_time(), user_id=pick(sink_users)
                )
                | dict(item_id=pick(items, 0.3), query_id=pick(query_ids, 0.4))
                | dict(listing_id=pick(listings, 0.7))
                for _ in range(90)
            ]
        ),
        serving=add_duplicates(
            [
                dict(
                    user_id=pick(sink_users), item_id=pick(items), point_id=pick(points)
                )
                for _ in items
            ]
        ),
        image_rows=add_duplicates(
            [
                dict(user_id=pick(users), item_id=pick(items[:8]))
                | dict(image_location=pick(urls), listing_id=pick(listings[:8]))
                for _ in range(160)
            ]
        ),
        image_files=[
            dict(url=u, status=s, content=c) for u, (s, c) in zip(urls, responses)
        ],
        encoder_weights=[
            dict(token=token, weights=random_embedding()) for token in tokens
        ],
    )
