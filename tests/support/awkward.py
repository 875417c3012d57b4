"""Generators for small tables of edge-case rows. All data, including addresses and malformed payloads, is synthetic.

Values are sampled from small domains with a fixed seed to produce key collisions and ties. Each table also
has one hot key.
"""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta
from random import Random

import numpy as np
from pyspark.sql import SparkSession

from shelfmark.categories import DEFAULT_CATEGORIES
from tests.support.files import encode

CATEGORY_CODES = DEFAULT_CATEGORIES.codes
MODEL_VERSIONS = [
    "1.0",
    "1.0",
    "2.0",
    "",
    "V1.0 ",
    "é/=%\n",
    "__HIVE_DEFAULT_PARTITION__",
    "v" * 300,
]

_BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)
_TEXT_FRAGMENTS = [
    *"chevaux cheval Continuation continuer les LIVRES livre piscines jouet l'été a b _ ref_a m² ½ 12 3x4".split(),
    *'e\u0301te\u0301 ŒUVRE größe жолмар ミロカ 🙂 𝒜𝒜 ｚｚ ٣٤ N/A , " "" \\ \\" \' #'.split(),
    *"<p> </p> <br/> < > <3 <!-- --> &amp; &lt;b&gt; &amp;lt; &#233; &#x2013; &nbsp; & &bogus;".split(),
    *[
        '<a title="x y">',
        "<!-- a > b -->",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\r",
        "\t",
        "\u00a0",
        "\u3000",
        "\x1c",
        "\x85",
    ],
    *["\0", "\ufeff"],
]
_EDGE_CASE_TEXTS = [
    None,
    None,
    "",
    " ",
    "N/A",
    "n/a ",
    "null",
    "NULL",
    "Null",
    "<NA>",
    '"',
    '""',
    "\\",
    "a 1 2 b",
    "7",
]
_INVALID_BODIES = [
    None,
    "",
    " ",
    "null",
    "[]",
    "7",
    '"x"',
    "{",
    "product_id=4",
    "{'email': 'a@b'}",
    "{,}",
]
_INVALID_BODY_TEMPLATES = [
    "{} x",
    "{}{{}}",
    "[{}]",
    "{},",
    "{}]",
    '{},{{"a":1}}',
    "{}]}}",
    "/**/{}",
]
_INVALID_IDS = '1.0 1e3 "-5" "+5" "" "12b" "٣" null true [3] {"a":1} 9223372036854775808 "9223372036854775808"'.split()


def generate_tables(spark: SparkSession, seed: int = 7) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    rng = Random(seed)
    features = _generate_features(rng)
    return {
        "categories": categories(),
        "model_weights": model_weights(),
        "product_features": features,
        "product_targets": _generate_targets(rng),
        "product_images": _generate_images(rng, features),
        "predict_requests": _generate_requests(rng, spark),
        "model_scores": _generate_scores(rng),
        "prediction_feedback": _generate_feedback(rng),
        "api_users": _generate_users(rng),
        "api_calls": _generate_calls(rng),
        "training_runs": _generate_runs(rng),
        "doc_pages": _generate_pages(rng),
    }


def categories() -> list[dict]:
    """Return one row per default category code, with some duplicate category names."""
    return [
        {"category_id": code, "ordinal": index, "category_name": f"name {index % 20}"}
        for index, code in enumerate(CATEGORY_CODES)
    ]


def model_weights() -> list[dict]:
    """Generate random weights for the text, image and fusion networks, with a small vocabulary."""
    rng = np.random.default_rng(7)
    terms = ["livr", "cheval", "continu", "le", "piscin", "jouet", "ミロカ", "unused"]
    shapes = {
        "text_hidden": (len(terms), 128),
        "text_output": (128, 27),
        "image_output": (64, 27),
        "fusion_hidden1": (192, 512),
        "fusion_hidden2": (512, 128),
        "fusion_output": (128, 27),
    }
    rows = []
    for layer, (n_inputs, n_outputs) in shapes.items():
        for index in rng.permutation(n_inputs + 1) - 1:
            term = terms[index] if layer == "text_hidden" and index >= 0 else ""
            weights = rng.normal(0, 1.5 / math.sqrt(n_inputs), n_outputs).tolist()
            rows.append(
                {
                    "layer": layer,
                    "input_index": index,
                    "term": term,
                    "idf": len(term) / 3,
                    "weights": weights,
                }
            )
    return rows


def _generate_text(rng: Random) -> str | None:
    if rng.random() < 0.4:
        return rng.choice(_EDGE_CASE_TEXTS)
    return "".join(
        rng.choice(_TEXT_FRAGMENTS) + rng.choice(["", " ", " "])
        for _ in range(rng.randint(1, 25))
    )


def _generate_timestamp(rng: Random) -> datetime:
    return _BASE_TIMESTAMP + timedelta(
        hours=rng.randrange(-30, 60), microseconds=rng.choice([0, -1])
    )


def _generate_features(rng: Random) -> list[dict]:
    rows = []
    for row_id in range(-3, 200):
        product_id = 2**40 if rng.random() < 0.3 else rng.choice([None, *range(150)])
        image_id = None if rng.random() < 0.05 else 5
        texts = {"designation": _generate_text(rng), "description": _generate_text(rng)}
        rows.append(
            {"row_id": row_id, **texts, "productid": product_id, "imageid": image_id}
        )
    for original, duplicate in zip(rows[10:30], rows[-20:]):
        duplicate.update(original, row_id=duplicate["row_id"])
    rows[0]["description"] = (
        "<b>" * 20_000 + "livre " * 20_000 + " " * 20_000 + "piscine"
    )
    return rows


def _generate_targets(rng: Random) -> list[dict]:
    codes = [*CATEGORY_CODES, *[CATEGORY_CODES[3]] * 15, None, 0, 9999]
    return [
        {"row_id": row_id, "prdtypecode": rng.choice(codes)}
        for row_id in range(-3, 205)
        if row_id % 23
    ]


def _generate_backbone(rng: Random) -> list[float | None] | None:
    values = [rng.randrange(-8, 24) / 8 for _ in range(64)]
    invalid_vectors = [
        None,
        [],
        values[1:],
        [*values, 0.0],
        *([invalid, *values[1:]] for invalid in (None, math.nan, math.inf, -math.inf)),
    ]
    return rng.choice(invalid_vectors) if rng.random() < 0.2 else values


def _generate_pixels(rng: Random) -> np.ndarray:
    height, width = (rng.choice([1, 2, 3, 5, 8, 13, 14, 21]) for _ in range(2))
    if rng.random() < 0.03:
        height, width = rng.choice([(300, 260), (4, 500)])
    image = np.full((height, width, 3), 255, np.uint8)
    top = rng.randrange(height // 3 + 1)
    left = rng.randrange(width // 3 + 1)
    content = image[top : height - rng.randrange(3), left : width - rng.randrange(3)]
    noise = np.frombuffer(rng.randbytes(content.size), np.uint8).reshape(content.shape)
    content[:] = rng.choice([noise, noise, noise, (200, 30, 90), (255, 255, 254), 255])
    return image


def _generate_images(rng: Random, features: list[dict]) -> list[dict]:
    names = {
        f"image_5_product_{row['productid']}.jpg"
        for row in features
        if rng.random() < 0.9
    }
    rows = []
    for name in sorted({*names, "IMAGE_5_product_1.jpg", "stray é.png", "", "12"}):
        image = _generate_pixels(rng)
        height, width, _ = image.shape
        row = {
            "file_name": name,
            "height": height,
            "width": width,
            "channels": 3,
            "pixels": image.tobytes(),
        }
        edge_cases = [
            {"channels": 1, "pixels": image[..., 0].tobytes()},
            {"channels": 4, "pixels": image[..., [0, 1, 2, 0]].tobytes()},
            {"channels": 2, "pixels": image[..., :2].tobytes()},
            {"pixels": image.tobytes()[1:]},
            {"pixels": None},
            {"height": None},
            {"height": 0, "pixels": b""},
            {"height": -height, "width": -width},
            {"height": 2**31 - 1, "width": 2**31 - 1},
        ]
        rows.append(
            {
                **row,
                **(rng.choice(edge_cases) if rng.random() < 0.25 else {}),
                "backbone": _generate_backbone(rng),
            }
        )
    return rows


def _generate_requests(rng: Random, spark: SparkSession) -> list[dict]:
    gradient = np.linspace(0, 255, 19 * 11 * 4).astype(np.uint8).reshape(19, 11, 4)
    jpegs = [
        encode(spark, gradient[..., :channels], "jpeg") for channels in (3, 3, 3, 3, 1)
    ]
    pngs = [encode(spark, gradient[..., :channels], "png") for channels in (3, 4, 1)]
    uploads = [
        *[None] * 10,
        *jpegs,
        *pngs,
        b"",
        b"Hello world",
        jpegs[0][:60],
        pngs[0][:20],
    ]
    names = [*["a.jpg"] * 8, "a.b.jpeg", "jpg", "a.JPG", "a.png", "a.jpg.", "", None]
    rows = [
        {
            "request_id": request_id,
            "sent_at": _generate_timestamp(rng),
            "caller_id": 1,
            "product_id": rng.choice([None, 7, -8]),
            "designation": _generate_text(rng),
            "description": rng.choice([_generate_text(rng), "", None]),
            "upload_name": rng.choice(names),
            "upload": rng.choice(uploads),
            "backbone": _generate_backbone(rng),
            "result_limit": rng.choice([None, None, 1, 3, 3, 27, 28, 2**31 - 1, 0, -1]),
        }
        for request_id in range(200)
    ]
    return _add_duplicates(rng, rows)


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    with_duplicates = [
        *rows,
        *rng.sample(rows, len(rows) // 5),
        *[rows[1]] * (len(rows) // 2),
    ]
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_scores(rng: Random) -> list[dict]:
    rows = []
    for score_id in range(600):
        values = [
            rng.choice(
                [0.0, -0.0, 0.03125, 0.09375, 0.30001, 0.30002, rng.random() / 3]
            )
            for _ in CATEGORY_CODES
        ]
        values[3] = rng.choice([values[3], 1.0])
        invalid_vectors = [
            None,
            [],
            values[1:],
            [*values, 0.0],
            *([invalid, *values[1:]] for invalid in (None, math.nan, 1.5, -0.1)),
        ]
        rows.append(
            {
                "score_id": score_id,
                "model_version": rng.choice(MODEL_VERSIONS),
                "row_id": 5 if rng.random() < 0.3 else rng.randrange(-5, 120),
                "probabilities": (
                    rng.choice(invalid_vectors) if rng.random() < 0.15 else values
                ),
            }
        )
    return [
        *rows,
        {
            "score_id": 600,
            "model_version": "never valid",
            "row_id": 5,
            "probabilities": None,
        },
    ]


def _generate_product_id(rng: Random) -> int:
    return 77 if rng.random() < 0.3 else rng.randrange(-2, 60)


def _generate_feedback(rng: Random) -> list[dict]:
    return [
        {
            "feedback_id": feedback_id,
            "product_id": rng.choice([1, rng.randrange(20), rng.randrange(100, 400)]),
            "model_version": rng.choice(MODEL_VERSIONS),
            "real_category_id": rng.choice([10, 40, 1140, 3]),
            "pred_category_id": rng.choice([10, 40, 1140, 60, 4]),
        }
        for feedback_id in rng.sample(range(-20, 900), 700)
    ]


def _generate_users(rng: Random) -> list[dict]:
    flags = [True, True, False, None]
    return [
        {
            "user_id": 2 * index,
            "email": f"u{index}@shop.example",
            "is_active": rng.choice(flags),
            "is_admin": rng.choice(flags),
        }
        for index in range(25)
    ]


def _generate_payload(
    rng: Random,
    fields: dict[str, tuple[list[str], list[str]]],
    field_probability: float,
) -> str | None:
    """Generate a JSON body from a random subset of the fields, occasionally with invalid values or a malformed body."""
    if rng.random() < 0.05:
        return rng.choice(_INVALID_BODIES)
    field_values = {
        key: rng.choice(invalid if rng.random() < 0.08 else valid)
        for key, (valid, invalid) in {
            **fields,
            "Product_ID": (['"x"', '{"email":[1]}'], ["1e999"]),
        }.items()
        if rng.random() < field_probability
    }
    members = [
        f'"{key}" : {value}'
        for key, value in rng.sample(sorted(field_values.items()), len(field_values))
    ]
    body = " {" + rng.choice([",", ",\n\t"]).join(members) + "}\n"
    return (
        rng.choice(_INVALID_BODY_TEMPLATES).format(body)
        if rng.random() < 0.05
        else body
    )


def _generate_calls(rng: Random) -> list[dict]:
    operations = ["create_feedback"] * 4 + ["update_feedback", "update_user"] * 2
    operations += ["remove_feedback", "create_user", "?"]
    category_values = (
        ["10", "40", '"40"', '"0040"', "-5", "9223372036854775807"],
        _INVALID_IDS,
    )
    version_values = (
        ['"1.0"', '""', "null", *['"2.0"', '"V1.0 "', '"\\u00e9"'] * 5],
        ["2.0", "true", "[]", '{"a":1,"a":2}'],
    )
    invalid_emails = [
        "null",
        "7",
        '""',
        '"a@"',
        '"@b"',
        '"a@b@c"',
        '"a b@c"',
        '"a@b\\n"',
        '"a\\u00a0@b"',
    ]
    rows = []
    for call_id in rng.sample(range(-50, 3000), 1500):
        operation = rng.choice(operations)
        product_id = _generate_product_id(rng)
        emails = ['"hot@shop.example"', '"admin@service.example"', '"U1@shop.example"']
        emails += [f'"u{rng.randrange(120)}@shop.example"'] * 9
        feedback_fields = {
            "product_id": ([str(product_id), f'"{abs(product_id)}"'], _INVALID_IDS),
            "model_version": version_values,
            "real_category_id": category_values,
            "pred_category_id": category_values,
        }
        user_fields = {
            "email": (emails, invalid_emails),
            "is_active": (["true", "false", "null"], ['"true"', "1"]),
            "is_admin": (["true", "false"], ["null", '"true"', "0"]),
        }
        fields = user_fields if operation.endswith("user") else feedback_fields
        rows.append(
            {
                "call_id": call_id,
                "sent_at": _generate_timestamp(rng),
                "caller_id": rng.choice([2, rng.randrange(60)]),
                "operation": operation,
                "feedback_id": rng.choice(
                    [None, 3, 3, *rng.sample(range(-25, 150), 6)]
                ),
                "user_id": rng.choice(
                    [None, 1, 4, 4, 4, *rng.sample(range(0, 50, 2), 6)]
                ),
                "payload": _generate_payload(
                    rng, fields, 0.96 if operation.startswith("create") else 0.5
                ),
            }
        )
    return _add_duplicates(rng, rows)


def _generate_runs(rng: Random) -> list[dict]:
    def generate_metric() -> float | None:
        return rng.choice(
            [None, math.nan, 0.0, 0.25, 0.5, 0.5, rng.random(), rng.random(), 1e-300]
        )

    def generate_history_entry() -> dict | None:
        metrics = {
            "loss": rng.choice([generate_metric(), math.inf, -math.inf]),
            "accuracy": generate_metric(),
            "val_loss": generate_metric(),
        }
        epoch = rng.choice([None, rng.randrange(9)])
        return (
            None
            if rng.random() < 0.05
            else {"epoch": epoch, **metrics, "val_accuracy": generate_metric()}
        )

    rows = []
    for run_id in ["", " a ", 'q"\n,', "null", "#x", "run_id", *map(str, range(150))]:
        arguments = {
            "batch_size": rng.choice([None, 32]),
            "train_patience": rng.choice([None, -1, 0, 1, 2, 3, 2**31 - 1]),
            "epochs": rng.choice([None, 5]),
            "set_staging": rng.choice([None, False, True, True]),
            "registered_model": rng.choice(
                [None, None, "text", "Text", "", f"rare {rng.randrange(12)}"]
            ),
        }
        rows.append(
            {
                "run_id": run_id,
                "model_type": rng.choice(["text", "image", "fusion"]),
                "started_at": _generate_timestamp(rng),
                "run_status": rng.choice(["FINISHED", "FINISHED", "FAILED"]),
                "args": rng.choice([None, *[arguments] * 8]),
                "nb_train": rng.choice([None, 80]),
                "nb_test": rng.choice([None, 0]),
                "initial_val_accuracy": generate_metric(),
                "history": rng.choice(
                    [
                        None,
                        [],
                        *[
                            [
                                generate_history_entry()
                                for _ in range(rng.randrange(1, 25))
                            ]
                        ]
                        * 8,
                    ]
                ),
                "registry_version": rng.choice([None, rng.randrange(-2, 9)]),
                "registry_stage": rng.choice(
                    [
                        None,
                        "None",
                        "Staging",
                        "Staging",
                        "staging",
                        "Production",
                        "Archived",
                    ]
                ),
            }
        )
    return rows


def _generate_pages(rng: Random) -> list[dict]:
    folders = ["", "", "a/", "a/b c/", "a/b c/d/", "tags/", "é?/", "x/y/"]
    names = [
        "index.md",
        "_index.md",
        "my_index.md",
        "faq.md",
        "b c.md",
        "b-c.md",
        "5%.md",
        "c++.md",
        "n.md.md",
        "guide",
    ]
    paths = {
        "index.md",
        "tags/guide.md",
        *(rng.choice(folders) + rng.choice(names) for _ in range(45)),
    }
    paths |= {f"{rng.choice(folders)}page\u00a0{number}.md" for number in range(40)}
    hrefs = [
        "/",
        "",
        ".",
        "..",
        "#top",
        "https://x.example",
        "mailto:a@x.example",
        "a/",
        "/a/b%20c/#x",
        "faq",
        "c++",
    ]
    hrefs += [
        "5%",
        "5%25",
        "%zz",
        "%C3",
        "%FF%41",
        "%C3%A9%3F/faq.md",
        "%ED%A0%80",
        "%F0%9F%99%82",
        "x%23y",
        "a//./../faq",
    ]
    dates = [
        None,
        None,
        "",
        "2024-02-29",
        "2023-02-29",
        "2024-01-05T10:20:30Z",
        "2024-01-05T24:00:00Z",
        "2024-1-5",
    ]
    dates += [
        "1970-01-01",
        "1970-01-01T00:00:00Z",
        "1969-12-31",
        "2024-01-05 ",
        "2024-01-05\n",
        "bientôt",
        "0000-01-01",
    ]
    tags = [
        "Guide",
        "guide/a/b",
        "/x",
        "y/",
        "a//b",
        "C++ api",
        " pad ",
        "!!",
        "",
        "É\u0301²",
        None,
    ]
    aliases = [
        "old",
        "../up",
        "../../../out/",
        "./a//b",
        "/rooted",
        "p q/",
        "..",
        "",
        None,
    ]
    words = ["image", "Images,", "l'image", "Modèle", "mot", "mot", "mot", "🙂"]
    words += ["fin.", "...", ". .", "\u3000", "&lt;", "<br>"]

    def generate_link() -> str:
        target = rng.choice(["index", rng.choice(hrefs), *rng.sample(sorted(paths), 2)])
        template = rng.choice(
            [
                *['<a href="{}">'] * 6,
                '<A class="k" HREF="{}">',
                '<a data-href="{}">',
                '<abbr href="{}">',
            ]
        )
        return template.format(rng.choice([target, target, target.rpartition("/")[2]]))

    def generate_paragraph() -> str:
        return " ".join(
            rng.choices(words, k=rng.choice([0, 1, 2, 29, 31, 33, 36, 70, 200]))
        )

    rows = []
    for path in sorted(paths):
        front_matter = {
            "title": rng.choice([None, "", "Une IMAGE", "modèle"]),
            "description": rng.choice(
                [
                    None,
                    None,
                    "",
                    ".a",
                    "a" * 149 + ".b.c",
                    "🙂" * 148 + ".b.c",
                    generate_paragraph(),
                ]
            ),
            "tags": rng.choice([None, rng.sample(tags, 3)]),
            "tag": rng.choice([None, None, "", " Guide ,\u00a0a/b,, guide"]),
            "aliases": rng.choice([None, rng.sample(aliases, 3)]),
            "permalink": rng.choice([None, None, "", "old", "p/3/"]),
            "draft": path != "index.md"
            and rng.choice([None, False, False, False, True]),
            "publish": rng.choice([None, False, True]),
            **{
                field: rng.choice(dates)
                for field in ("created", "lastmod", "updated", "published")
            },
        }
        html = (
            generate_paragraph()
            + " ".join(generate_link() for _ in range(rng.randrange(8)))
            + rng.choice(["", " a < b"])
        )
        rows.append(
            {
                "file_path": path,
                "front": rng.choice([None, *[front_matter] * 9]),
                "html": rng.choice([None, *[html] * 15]),
                "file_created": _generate_timestamp(rng),
                "file_modified": _generate_timestamp(rng),
            }
        )
    return rows
