"""Synthetic source tables for the tests, with a known signal and a wide range of edge cases.

Each restaurant has a latent hygiene risk that lowers its star ratings, adds hygiene terms to its reviews and raises
its violation counts. The data is heavily skewed towards one restaurant, one author and one text. All names, texts and
malformed records are fictional.
"""

import datetime
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platecast.sources.tables import SCHEMAS

NUM_RESTAURANTS = 60
TOPICS = ("dirty", "gross", "mold", "mouse", "rotten", "sick", "unheard")
STOP_WORDS = ("a", "and", "i", "the", "was", "we")
MODIFIERS = {"not": -0.5, "very": 1.3, "extremely": 1.6, "hardly": 0.0}
POSITIVE_WORDS = {"great": 0.8, "good": 0.6, "tasty": 0.9}
NEGATIVE_WORDS = {"bad": -0.7, "awful": -1.0, "slow": -0.3}
CUISINES = [
    [f"{start}{vowel}{end}" for vowel in "aeiou" for end in ("lo", "mi", "ka")]
    for start in "bdfgp"
]
EDGE_CASE_TEXTS = (
    None,
    "",
    " \n",
    "10/10 !!!",
    "Café. café!\tﬁlet ｍｅｎｕ 食堂 🍜 ",
    "not very good.Not\r\nbad? hardly great",
    "balox and ballo and blo and blao",
    "extremely very tasty, Paris x y z",
    "Subject: no blank line",
    "From: Someone\n\nSubject: too late",
    "walking walked walks slowly dishes using",
)
EDGE_CASE_DATES = (
    None,
    "",
    "2013-02-30",
    "14/03/2011",
    "2012-1-05",
    "2012-01-05 ",
    "0000-01-01",
    "2012-01",
)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write source tables to Parquet with their declared schemas. Omitted tables are empty; omitted fields are null."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def generate_source_tables() -> dict[str, list[dict]]:
    """Generate rows for all source tables deterministically from a fixed seed."""
    rng = np.random.default_rng(7)
    risk_scores = rng.uniform(size=NUM_RESTAURANTS)
    reviews, tips = _generate_reviews_and_tips(rng, risk_scores)
    inspections = _generate_inspections(rng, risk_scores, 1900)
    template = [
        row | dict.fromkeys(("score_lvl_1", "score_lvl_2"), 0)
        for row in inspections[1700:]
    ]
    return {
        "reviews": reviews,
        "tips": tips,
        "reviewers": _generate_users(rng),
        **_generate_business_tables(rng, risk_scores),
        "inspections": inspections[:1700],
        "submission_template": [
            row | {"line_no": 900 - 3 * n, "score_lvl_3": None}
            for n, row in enumerate(template)
        ],
        "drop_lines": _generate_raw_feed(),
        **_words(rng),
        "area_aliases": [
            {"alias": alias, "area": area}
            for alias, area in [
                ("Docks", "Docks"),
                ("Docks", "Hill"),
                ("Old Town", "Centre"),
                ("Centre", "Middle"),
            ]
        ],
    }


def _day(offset: int) -> datetime.date:
    return datetime.date(2006, 6, 1) + datetime.timedelta(int(offset))


def _generate_sentence(rng, restaurant_idx: int, risk_score: float) -> str:
    dishes = [
        dish + rng.choice(["", "s"])
        for dish in rng.choice(CUISINES[restaurant_idx % 5], 3)
    ]
    sentiment_word = rng.choice(
        list(NEGATIVE_WORDS if rng.uniform() < risk_score else POSITIVE_WORDS)
    )
    hygiene_terms = (
        [rng.choice(TOPICS), rng.choice(TOPICS)]
        if rng.uniform() < risk_score**2
        else []
    )
    noun = rng.choice(["table", "menu", "staff", "room", "Paris"])
    return (
        " ".join(
            [
                "The",
                noun,
                *dishes,
                "was",
                rng.choice(["", "", "very", "not"]),
                sentiment_word,
                *hygiene_terms,
            ]
        )
        + "."
    )


def _generate_reviews_and_tips(
    rng, risk_scores: np.ndarray
) -> tuple[list[dict], list[dict]]:
    posts = []
    for post_idx in range(2400):
        restaurant_idx = (
            0 if post_idx % 3 == 0 else int(rng.integers(NUM_RESTAURANTS - 3))
        )
        text = " ".join(
            _generate_sentence(rng, restaurant_idx, risk_scores[restaurant_idx])
            for _ in range(rng.integers(1, 4))
        )
        if post_idx % 20 == 1:
            text = f"From: Someone\nSubject: Dinner {rng.choice(['notes', 'notes', 'notes', 'rant'])}\r\n\n{text}"
        if post_idx % 25 == 2:
            text = posts[-1]["text"] + " Good."
        posts.append(
            {
                "business_id": (
                    f"b{restaurant_idx}"
                    if post_idx % 40
                    else rng.choice(["b1-twin", "elsewhere", "unlisted"])
                ),
                "user_id": (
                    None
                    if post_idx % 50 == 7
                    else f"u{0 if post_idx % 3 == 1 else rng.integers(45)}"
                ),
                "date": _day(
                    500 if post_idx % 12 == 0 else rng.integers(1500)
                ).isoformat(),
                "text": "Great food and good staff!" if post_idx % 11 == 5 else text,
                "stars": (
                    None
                    if post_idx % 30 == 4
                    else int(
                        np.clip(
                            rng.normal(5.3 - 4 * risk_scores[restaurant_idx], 0.9), 1, 5
                        )
                    )
                ),
            }
        )
    for case_idx, text in enumerate(EDGE_CASE_TEXTS * 2):
        posts[100 * case_idx + 10]["text"] = text
    for case_idx, date in enumerate(EDGE_CASE_DATES * 2):
        posts[140 * case_idx + 20]["date"] = date
    votes = [
        None,
        {"cool": 1, "funny": None, "useful": 4},
        {"cool": 0, "funny": 2, "useful": 0},
        {"useful": 1},
    ]
    reviews = [
        post
        | {
            "review_id": f"{'aZé_'[n % 4]}{n}",
            "votes": votes[rng.integers(4)],
            "type": "review",
        }
        for n, post in enumerate(posts[:2000])
    ]
    tips = [
        post | {"tip_no": 7 * n, "likes": [None, 0, 3][n % 3], "type": "tip"}
        for n, post in enumerate(posts[2000:])
    ]
    return reviews + reviews[:30] + [reviews[3]] * 200, tips


def _generate_users(rng) -> list[dict]:
    signup_dates = (
        "2005-03",
        "2007-08-15",
        "2009-12",
        None,
        "unknown",
        "2011-13",
        "2006-06-01",
    )
    return [
        {
            "user_id": f"u{n}",
            "name": f"Author {n % 6}",
            "member_since": signup_dates[n % 7],
            "review_count": None if n == 8 else int(rng.integers(300)),
            "average_stars": None if n == 14 else float(rng.integers(51)) / 10,
            "fans": n,
            "elite": [None, [], [2007], [2006, 2012]][n % 4],
            "votes": {"cool": n},
            "type": "user",
        }
        for n in range(42)
    ]


def _generate_business_tables(rng, risk_scores: np.ndarray) -> dict[str, list[dict]]:
    attributes = [
        None,
        {},
        {
            "Good For Kids": "false",
            "Good for Kids": "true",
            "Price Range": "2",
            "Wi-Fi": "no",
            "Take-out": "TRUE",
        },
        {
            "Ambience": '{"casual":true,"trendy":true,"upscale":"true","zany":true}',
            "Price Range": "cheap",
        },
        {
            "Parking": '{"street":true,',
            "Music": '{"dj":true} x',
            "Alcohol": "full_bar",
            "Price Range": "3",
        },
        {
            "Dietary Restrictions": '{"halal":1,"soy-free":true}',
            "Good For": "[]",
            "BYOB/Corkage": "no",
            "BYOB": None,
        },
    ]
    hours = [
        None,
        {
            "Monday": {"open": "9:30", "close": "02:00"},
            "Friday": {"open": "25:00", "close": "late"},
        },
        {
            "Monday": {"open": "00:00", "close": "17:30"},
            "monday": {"open": "23:00", "close": ""},
            "Sunday": None,
        },
    ]
    addresses = [
        "12 Elm St\nTown, ZZ 02135",
        "7B Oak Way\r\nTown, ZZ 00114-0042",
        "99\n1 2",
        "Pier Rd, ZZ",
        None,
    ]
    categories = [
        ["Pizza", "Bar"],
        ["Bar", "Bar", "bar"],
        [],
        None,
        [f"Kind {n}" for n in range(9, 0, -1)],
        [""],
    ]
    neighborhoods = [
        ["Docks"],
        ["Old Town", "Hill", "Docks", "Far"],
        None,
        ["Centre"],
        [],
    ]

    def make_business(business_id: str, n: int, risk_score: float) -> dict:
        return {
            "business_id": business_id,
            "name": f"Place {n % 50}",
            "full_address": addresses[n % 5],
            "city": ["Town", "town ", None][n % 3],
            "latitude": None if n % 17 == 3 else round(42 + rng.uniform() / 10, 2),
            "longitude": round(-71 + rng.uniform() / 10, 4),
            "stars": None if n == 9 else round(2 * (5 - 4 * risk_score)) / 2,
            "review_count": None if n == 4 else int(rng.integers(200)),
            "open": n % 4 > 0,
            "categories": categories[n % 6],
            "neighborhoods": neighborhoods[n % 5],
            "attributes": attributes[n % 7 % 6],
            "hours": hours[n % 3],
            "type": "business",
        }

    businesses = [
        make_business(f"b{n}", n, risk_scores[n])
        for n in range(NUM_RESTAURANTS)
        if n != 11
    ]
    businesses += [
        make_business("b1-twin", 62, risk_scores[1] / 2),
        make_business("elsewhere", 63, 0.5),
    ]
    crosswalk = [
        {
            "restaurant_id": _make_restaurant_id(n),
            f"external_id_{n % 2}": f"b{n}",
            "line_no": 2 * n,
        }
        for n in range(NUM_RESTAURANTS)
    ]
    crosswalk[0]["external_id_3"] = "b1-twin"
    crosswalk[1] |= {"external_id_2": "b1-twin", "external_id_3": "b1-twin"}
    crosswalk[2]["external_id_2"] = "unlisted"
    checkin_counts = [{"1-0": 3, "2-0": None, "9-4": 40}, {}, None, {"5-5": 1}]
    checkin_business_ids = [f"b{n}" for n in range(0, NUM_RESTAURANTS - 8)] + [
        "b1-twin",
        "unlisted",
    ]
    return {
        "businesses": businesses,
        "crosswalk": [*crosswalk, {"restaurant_id": "NOSLOTS", "line_no": 999}],
        "checkins": [
            {
                "business_id": business_id,
                "checkin_info": checkin_counts[n % 4],
                "type": "checkin",
            }
            for n, business_id in enumerate(checkin_business_ids)
        ],
    }


def _make_restaurant_id(index: int) -> str:
    return (
        ("00123456", "1e500000", ' a,"b" ', "")[index - 3]
        if 3 <= index <= 6
        else f"R{index}"
    )


def _generate_inspections(rng, risk_scores: np.ndarray, num_rows: int) -> list[dict]:
    rows = []
    for inspection_idx in rng.permutation(num_rows).tolist():
        restaurant_idx = int(rng.integers(NUM_RESTAURANTS + 1))
        risk_score = risk_scores[restaurant_idx % NUM_RESTAURANTS]
        violation_counts = rng.poisson(
            np.array([5, 0.8, 2.0]) * risk_score + 0.05
        ).tolist()
        rows.append(
            {
                "inspection_id": (
                    inspection_idx
                    if inspection_idx % 100
                    else 2**53 + inspection_idx + 1
                ),
                "inspection_date": _day(rng.integers(170) * 10),
                "restaurant_id": _make_restaurant_id(restaurant_idx),
                **{
                    f"score_lvl_{level}": count
                    for level, count in enumerate(violation_counts, start=1)
                },
            }
        )
    return rows


def _words(rng) -> dict[str, list[dict]]:
    dishes = [dish for cuisine in CUISINES for dish in cuisine]
    entries = [{"word": word, "is_stop": True} for word in STOP_WORDS]
    entries += [
        {"word": word, "factor": factor, "is_stop": word == "not"}
        for word, factor in MODIFIERS.items()
    ]
    entries += [
        {
            "word": word,
            "lemma": word,
            "polarity": score,
            "subjectivity": abs(score),
            "valence": 3 * score,
        }
        for word, score in (POSITIVE_WORDS | NEGATIVE_WORDS).items()
    ]
    entries += [
        {"word": word, "is_topic": True, "valence": -1.5 if word == "sick" else None}
        for word in TOPICS
    ]
    entries += [{"word": f"{dish}s", "lemma": dish} for dish in dishes]
    hygiene_centroid = rng.normal(size=12)
    vectors = {
        word: rng.normal(size=12) * 3
        for word in (*dishes, *POSITIVE_WORDS, "Paris", "Good", "café")
    }
    vectors |= {
        word: hygiene_centroid + rng.normal(size=12)
        for word in (*TOPICS[:-1], "Dirty", "awful")
    }
    vectors["two words"] = vectors["twice"] = 2 * vectors["mold"]
    return {
        "lexicon": [{"is_stop": False, "is_topic": False} | entry for entry in entries],
        "word_vectors": [
            {"word": word, "vector": vector.tolist()}
            for word, vector in vectors.items()
        ],
    }


def _generate_raw_feed() -> list[dict]:
    review = {
        "review_id": "new",
        "business_id": "b1",
        "stars": 4,
        "text": " café ",
        "votes": {"useful": 2},
    }
    lines = [
        ("review", json.dumps(review)),
        (
            "review",
            json.dumps(review | {"review_id": "a0", "extra": [1]}, ensure_ascii=False),
        ),
        (
            "review",
            '{"review_id": "a0", "business_id": "b2", "date": 2011, "votes": null}',
        ),
        ("review", '{"review_id": "a0", "business_id": "b2", "stars": "five"}'),
        ("review", '{"review_id": "x", "business_id": "b2", "stars": 4.5}'),
        ("review", '{"review_id": "x", "business_id": "b2", "votes": {"cool": true}}'),
        ("review", '{"review_id": "x", "business_id": "b2", "votes": []}'),
        ("review", '{"review_id": "x", "business_id": "b2", "stars": 3000000000}'),
        ("review", '{"review_id": null, "business_id": "b2"}'),
        ("review", '{"stars": ""}'),
        ("review", json.dumps(review)[:-9]),
        ("review", json.dumps(review) + " trailing"),
        ("review", json.dumps(review) + "," + json.dumps(review)),
        ("review", f"[{json.dumps(review)}]"),
        ("review", "{'review_id': 'x', 'business_id': 'b2'}"),
        *(
            ("tip", line)
            for line in (
                "",
                "  ",
                "null",
                "7",
                "{}",
                ' {"business_id": "b1", "likes": 3, "stars": "n/a"} ',
            )
        ),
        (
            "user",
            '{"user_id": "u1", "average_stars": 4, "elite": [2009], "votes": {"useful": 9}}',
        ),
        ("user", '{"user_id": "u1", "elite": ["soon"]}'),
        ("user", '{"user_id": "u1", "average_stars": "NaN"}'),
        (
            "business",
            '{"business_id": "b1", "stars": 3.5, "attributes": {"A": true, "a": 2, "B": {"c": false}}}',
        ),
        (
            "business",
            '{"business_id": "b1", "attributes": {}, "hours": {"Monday": {"open": "9:00"}}}',
        ),
        ("business", '{"business_id": "b1", "open": "yes"}'),
        ("business", '{"business_id": "b1"}'),
        (
            "checkin",
            '{"business_id": "b1", "checkin_info": {"1-1": 2, "2-1": 3000000000, "3-1": null}}',
        ),
        ("checkin", '{"business_id": "b1", "checkin_info": {}}'),
        ("checkin", '{"business_id": "b1", "checkin_info": {"1-1": "many"}}'),
    ]
    return [
        {"line_no": 2 * n, "feed": feed, "raw_line": line}
        for n, (feed, line) in enumerate(lines)
    ]
