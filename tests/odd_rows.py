"""Small edge-case test tables. All values, including the malformed text, are synthetic."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime, timedelta

from aislekit.schemas import FEATURES, PRICE_FEATURE

START = datetime(2024, 6, 30, 23, 30, tzinfo=UTC)
LATEST_MODEL = "20241399_000000"

CATEGORIES = ["Toys"] * 4 + [
    "toys",
    "Café",
    "Café",
    'A, "B"\nC',
    " padded ",
    "",
    "Old",
    "Loop",
    "Unknown-7",
    None,
]
PRICES = (
    [None] * 4
    + [9.99] * 4
    + [
        0.0,
        -0.0,
        -3.0,
        0.01,
        20.0,
        35.5,
        1e7,
        float("nan"),
        float("inf"),
        float("-inf"),
    ]
)
SKUS = ["HOT"] * 6 + ["hot", " HOT ", "\tHOT", "", " ", None, "A1", "B2", "C3", "D4"]
MANUFACTURERS = ["Acme"] * 4 + [
    "ACME ",
    " acme",
    " Acme",
    "Ölwerk",
    "ÖLWERK",
    "",
    "  ",
    None,
    "Solo",
]
TEXTS = [
    None,
    "",
    " ",
    "Steel kettle 1.5 kg, 20 x 10x5.5 cm",
    "v1.5g then 12OZ of WOOD; plywood and glass_top",
    "2 x 3",
    "x 4 inches",
    "1.2.3 lb or 7 pounds. 5 grams",
    "★ bright ™ “quoted” 😀 é m² ½",
    "\x1c  padded\ttext \x85",
    "line\nbreak\r\n\x00 control​",
    "Ünïcödé 玩具 متين toy toy TOY",
    "the and of",
    "1x2x3INCHES cotton-nylon",
    "long" + " " * 3000 + "gap " + "word " * 4000 + "rubber 3 lb",
]
ATTRIBUTES = {
    "Net Weight": [
        "2 KG",
        " 3.5 ounces ",
        "2kg",
        "1. g",
        "5 grams",
        "2  kg",
        "4 lb\n",
        "",
        None,
    ],
    "net weight": ["1 lb", None],
    "Net-Weight": ["9 g"],
    "Outer Size": [
        "1 x 2.5 X 3 Inches; 4 g\nmore",
        "1 x 2 x 3 cm",
        "1 x 2 cm",
        "1x2x3 cm",
        "1 x 2 x 3 cms",
        None,
    ],
    "First Listed": [
        "2024-02-29",
        "2023-02-29",
        "MAY 5, 2021",
        "February 30, 2020",
        "Sep 5, 2021",
        "2024-1-5",
        None,
    ],
    "Discontinued?": ["Yes", " false", "y", None],
    "Größe 😀": ["L", ""],
    "Only Null": [None],
    "": ['{"a": 1}'],
}
BODIES = [
    "[]",
    " [ ] \n",
    "",
    "null",
    '{"Category": "Toys"}',
    '[{"Category": "Toys"}',
    '[{"Category": "Toys"}] trailing',
    '[{"Category": "Toys"}][]',
    "[{'Category': 'Toys'}]",
    '[null, 5, "{\\"Category\\": \\"text\\"}", [{"Category": "nested"}], {}, true]',
    '[{"Category": 5, "Price": "1.5", "Title": ["a"], "Features": "a", "Details": [1], '
    '"SKU": {"a": 1}, "Extra": false}]',
    '[{"Category": "Toys", "Details": {"twice": "1", "twice": 2, "inner": {"x": 1, "x": 2}}, "Price": [1]}]',
    '[{"Price": 3, "Details": {}, "Features": [], "Description": [null, ""], "category": "lower", "SKU": ""}]',
    '[\n {"Category": "Caf\\u00e9", "Price": 1e2, "Details": {"b": 1, "B": {"c": [1]}, "a\\tb": null, "b ": "x"}}\n]',
    '[{"Category": null, "Price": "NaN", "Details": "none", "Manufacturer": "😀"}, {"Price": true, "Details": null}]',
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate all input tables with skewed keys, ties, duplicates, nulls and orphaned foreign keys."""
    rng = random.Random(seed)

    def make_timestamp() -> datetime:
        return START + timedelta(
            days=rng.choice([0, 0, 1, 6, 7, 8, 14, 31, 40]),
            minutes=rng.choice([0, 0, 30, 31]),
        )

    def sample_texts() -> list | None:
        return rng.choice(
            [None, [], *[rng.choices(TEXTS, k=size) for size in (1, 2, 3)]]
        )

    def make_product_fields(extra_attributes: dict, skus: list) -> dict:
        attributes = ATTRIBUTES | extra_attributes
        entries = [
            {"key": key, "value": rng.choice(attributes[key])}
            for key in rng.choices(list(attributes), k=rng.randrange(9))
        ]
        return {
            "price": rng.choice(
                [*PRICES, round(rng.uniform(1, 90), 2), round(rng.uniform(1, 90), 2)]
            ),
            "title": rng.choice(TEXTS),
            "features": sample_texts(),
            "description": sample_texts(),
            "details": entries if rng.random() < 0.9 else None,
            "sku": rng.choice(skus),
            "manufacturer": rng.choice(MANUFACTURERS),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=10) + [rows[0]] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    all_skus = [*SKUS, "NEW1", "NEW2", "NEW3"]
    products = [
        {
            "product_id": n - 5,
            "category": rng.choice(CATEGORIES),
            **make_product_fields({}, SKUS),
        }
        for n in range(150)
    ]
    products += [
        products[0] | {"product_id": 1 << 62},
        products[1] | {"product_id": 900, "category": "Lone"},
    ]
    listings = [
        {
            "listing_id": n,
            "listed_at": make_timestamp() if n % 9 else None,
            "received_at": make_timestamp(),
        }
        | make_product_fields({"Brand New": ["x", None]}, all_skus)
        for n in range(70)
    ]
    model_ids = ["20240101_000000", "20240202_000060", LATEST_MODEL, "gone"]
    requests = [
        {
            "request_id": n,
            "scored_at": make_timestamp(),
            "logged_at": make_timestamp(),
            "model_id": rng.choice(model_ids),
            "sku": rng.choice(all_skus),
            "y_pred": rng.choice([0, 0, 1, 2, 3, 7, None]),
            "confidence": rng.choice([None, 0.25, 0.5, 0.875]),
        }
        for n in range(160)
    ]
    reviewed_skus = [sku for sku in all_skus if sku is not None] + ["NOWHERE"]
    return {
        "products": products,
        "listings": add_duplicates(listings),
        "scoring_log": add_duplicates(requests),
        "label_reviews": [
            {"review_id": n, "reviewed_at": make_timestamp()}
            | {"sku": rng.choice(reviewed_skus), "category": rng.choice(CATEGORIES)}
            for n in range(120)
        ],
        "market_facts": [
            {
                "fact_id": n,
                "sku": rng.choice(all_skus[:-5]),
                "observed_at": make_timestamp(),
            }
            | {
                "rating": rng.choice([None, 1.5, 5.0]),
                "units_sold": rng.choice([None, n]),
            }
            for n in range(60)
        ],
        "feed_files": [
            {
                "file_name": f"products_labeled_{n}.json.gz",
                "delivered_at": make_timestamp(),
                "body": body,
            }
            for n, body in enumerate(BODIES + BODIES[-2:])
        ],
        "holdout_predictions": [
            {
                "product_id": product_id,
                "model_id": model_id,
                "y_test": rng.randrange(6),
                "y_pred": rng.randrange(1, 7),
            }
            | {
                "y_proba": rng.choices(
                    [0.0, 0.0, 0.1, 0.3, 0.7, 0.9, 1.0], k=7 + model_index
                )
            }
            for model_index, model_id in enumerate(model_ids)
            for product_id in (
                rng.sample(range(-5, 170), 90)
                if model_id != "gone"
                else range(5000, 5004)
            )
        ],
        "text_vectors": [
            {"product_id": n, "text_field": field, "embedding": vector}
            for n in range(20)
            for field, vector in (
                ("title", [rng.gauss(3, 1) for _ in range(96)] if n % 7 else None),
                ("features", [0.0] * 96),
                ("description", None),
            )
        ],
        "feature_rows": _make_feature_rows(rng),
        "model_runs": _make_model_runs(model_ids),
        "model_trees": _make_model_trees(rng, [model_ids[0], LATEST_MODEL, "manual"]),
        "taxonomy": _taxonomy_rows(),
    }


def _make_feature_rows(rng: random.Random) -> list[dict]:
    return [
        {name: rng.choice([-1.0, -0.0, 0.0, 0.5, 0.5, 2.25]) for name in FEATURES}
        | {"row_id": n, "category": category, PRICE_FEATURE: price, "details_1": 0.1}
        | {
            "details_2": 7.0 if price is not None else rng.random(),
            "details_3": 1000 + rng.random(),
        }
        for n in range(60)
        for category, price in [
            (
                rng.choice([None, *CATEGORIES[2:7], None]),
                rng.choice([None, 0.0, 0.5, 1.0]),
            )
        ]
    ]


def _make_model_runs(model_ids: list[str]) -> list[dict]:
    best_params = {
        "n_estimators": 3,
        "max_depth": "4",
        "gamma": None,
        "subsample": 0.5,
        "other": 2,
        "flag": True,
    }
    metadata = json.dumps(
        {
            "best_params": best_params,
            "best_cv_score": 0.75,
            "grid_search_params": {"gamma": [0, 1]},
        }
    )
    runs = [
        (
            model_ids[0],
            ["Toys", "toys", 'A, "B"\nC', " padded ", "", "Café", "Old"],
            metadata + " trailing",
        ),
        (model_ids[1], None, "[1]"),
        (LATEST_MODEL, ["Café", "Toys", ""], metadata),
        ("manual", [], metadata[:40]),
        ("99999999_9999999", ["Toys"], None),
        ("99999999_999999\n", ["Toys"], '{"best_params": 5, "best_cv_score": "0.5"}'),
    ]
    return [dict(zip(("model_id", "class_names", "metadata"), run)) for run in runs]


def _make_model_trees(rng: random.Random, model_ids: list[str]) -> list[dict]:
    def build_subtree(nodes: list, cover: float, depth: int) -> int:
        node_index = len(nodes)
        nodes.append({"leaf": rng.choice([-1.0, 0.0, 0.25, 0.5]), "cover": cover})
        if depth and rng.random() < 0.85:
            fraction = rng.choice([0.125, 0.5, 0.75])
            right_child = build_subtree(nodes, cover * fraction, depth - 1)
            left_child = build_subtree(nodes, cover * (1 - fraction), depth - 1)
            nodes[node_index] = {
                "feature": rng.choice(
                    [
                        PRICE_FEATURE,
                        "details_0",
                        "details_10",
                        "title_emb_3",
                        "desc_emb_49",
                    ]
                ),
                "threshold": rng.choice([0.0, 0.5, 1.0]),
                "if_less": left_child,
                "if_not": right_child,
                "if_null": rng.choice([left_child, right_child]),
                "cover": cover,
            }
        return node_index

    trees = []
    for model_id in model_ids:
        for class_index in range(4):
            for boost_round in range(1 + class_index % 3):
                nodes: list = []
                build_subtree(nodes, 4096.0, 0 if class_index == 3 else 4)
                tree = {
                    "model_id": model_id,
                    "class_index": class_index,
                    "boost_round": boost_round,
                    "nodes": nodes,
                }
                trees.append(tree | {"tree_id": len(trees)})
    return rng.sample(trees, len(trees))


def _taxonomy_rows() -> list[dict]:
    merge_chain = [
        (f"Step {n}", None, f"Step {n + 1}" if n < 130 else "Toys") for n in range(131)
    ]
    rows = [
        ("Toys", "Family", None),
        ("Café", "Living", None),
        ("toys", None, "Not Listed"),
        ("Old", None, "Step 0"),
        ("Loop", "Odd", "Loop 2"),
        ("Loop 2", None, "Loop"),
        ("", None, "Loop"),
        (" padded ", None, " padded "),
    ]
    return [
        dict(zip(("category", "department", "merged_into"), row))
        for row in rows + merge_chain
    ]
