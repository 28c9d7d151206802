"""Small test tables of edge-case values. All data, including the malformed lines, is synthetic."""

from __future__ import annotations

import math
import random

from keepline.schema import CUSTOMER_COLUMNS
from tests.support import day

HOT_ID = "HOT"

COLUMN_VALUES = {
    "gender": ["Female", " Male ", "male", "", None],
    "partner": ["Yes", "No", "No\t", "  "],
    "dependents": ["Yes", "No", None],
    "tenure": [
        "0",
        "-1",
        " 12 ",
        "12.7",
        "13",
        "24",
        "25",
        "48",
        "49",
        "60",
        "61",
        "1e1",
        "\t7\n",
        "3e9",
        "n/a",
        "",
        None,
    ],
    "contract": ["Monthly", "Monthly", " Annual", "monthly", "Annual\u00a0", " ", None],
    "paymentmethod": [
        "Card",
        "Cash, at counter",
        'Voucher "Plus"',
        "a.b`c",
        "x & y=z",
        "\U0001f4f6",
        "\uff21",
        None,
    ],
    "monthlycharges": [
        0.0,
        -0.0,
        -3.5,
        35.0,
        35.25,
        70.0,
        70.5,
        99.0,
        120.25,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ],
    "totalcharges": [
        " ",
        "n/a",
        "1e3",
        "1,200.5",
        "NaN",
        "-Infinity",
        " 350.25 ",
        "0",
        ".5",
        "7.",
        None,
    ],
    "churn": ["Yes", "Yes", "No", "No", " No ", "yes", "", None],
    "internetplan": ["Fibre", "Copper", "", None],
    "servicearea": ["K\u00e9l", "Ke\u0301l", "North", " ", None],
    "paperless": [True, False, None],
    "supportcalls": [0, 1, 2, 5, 9, None],
}
SCORES = [
    0.0,
    -0.0,
    1.0,
    0.5,
    0.29,
    0.57,
    0.58,
    0.7,
    math.nextafter(0.5, 0),
    5e-324,
    -0.1,
    1.5,
    math.nan,
    None,
]
HEADER = ",".join(CUSTOMER_COLUMNS)


def random_customer(rng: random.Random, customer_id: str | None) -> dict:
    return {
        "customerid": customer_id,
        **{name: rng.choice(values) for name, values in COLUMN_VALUES.items()},
    }


def to_csv_line(record: dict) -> str:
    fields = [
        "" if value is None else str(value).replace("\n", "")
        for value in record.values()
    ]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if "," in field or '"' in field else field
        for field in fields
    )


def _random_customer_id(rng: random.Random) -> str | None:
    other_ids = [None, "", "  ", " C1 ", "c1", *(f"C{n}" for n in range(110, 135))]
    return HOT_ID if rng.random() < 1 / 3 else rng.choice(other_ids)


def _with_duplicates(rng: random.Random, records: list[dict]) -> list[dict]:
    """Add duplicates and randomize the order. One record makes up about a third of the result."""
    all_records = records + rng.sample(records, 20) + [records[0]] * (len(records) // 2)
    return rng.sample(all_records, len(all_records))


def _generate_updates(rng: random.Random) -> list[dict]:
    records = []
    for update_id in rng.sample(range(1000), 240):
        changed_day = rng.choice(
            [-20, -0.01, 0, 4.99, 5, 30.99, 31, 32, 100, 130, 250, 364.99]
        )
        landed_day = changed_day + rng.choice([-1, 0, 1, 7, 7.00001, 120])
        note = rng.choice([None, "  ", " two\nlines "])
        metadata = {
            "update_id": update_id,
            "changed_at": day(changed_day),
            "landed_at": day(landed_day),
        }
        records.append(
            {**metadata, **random_customer(rng, _random_customer_id(rng)), "note": note}
        )
    return _with_duplicates(rng, records)


def _generate_score_log(rng: random.Random) -> list[dict]:
    records = [
        {
            "score_id": score_id,
            "customerid": _random_customer_id(rng),
            "model": rng.choice(["primary", "primary", "Primary", "other", ""]),
            "scored_at": day(rng.choice([-30, 0, 5, 31, 38, 200])),
            "score": rng.choice([*SCORES, *(rng.random() for _ in range(10))]),
            "label": rng.choice([0, 0, 0, 1, 1, -1, None]),
        }
        for score_id in range(500)
    ]
    edge_cases = [
        ("stayers", 0.2, 0),
        ("stayers", 0.9, 0),
        ("leavers", 0.1, 1),
        ("invalid", math.nan, 1),
    ]
    edge_cases += [("flat", 0.5, label) for label in (0, 0, 1, 1)]
    edge_cases += [("perfect", score, round(score)) for score in (0.1, 0.2, 0.8, 0.9)]
    for score_id, (model, score, label) in enumerate(edge_cases, start=500):
        records.append(
            {
                "score_id": score_id,
                "customerid": "C1",
                "model": model,
                "scored_at": day(0),
                "score": score,
                "label": label,
            }
        )
    return _with_duplicates(rng, records)


def _generate_uploads(rng: random.Random) -> list[dict]:
    def generate_lines(count: int) -> list[str]:
        return [
            to_csv_line(random_customer(rng, _random_customer_id(rng)))
            for _ in range(count)
        ]

    malformed_lines = [
        "",
        "C9,cut short",
        generate_lines(1)[0] + ",extra",
        '"unclosed' + "," * 13,
        'a"b' + "," * 13,
        '"a"b' + "," * 13,
        " ",
    ]
    contents = [
        None,
        "",
        HEADER,
        "\ufeff" + "\r\n".join([HEADER.upper(), *generate_lines(40)]) + "\r\n",
        "\n".join(
            [
                HEADER,
                *generate_lines(20),
                *malformed_lines,
                '""' + ',""' * 13,
                *generate_lines(20),
            ]
        ),
        ' Churn ,"CustomerId",churn,,Age,Flag,Big,Real,Unused\n'
        "Yes,C1,No,x,+7,TRUE,9223372036854775808,1.,\nNo,C1,,,-0,false,1,2e3,\n",
        'customerid,"broken\nC1,x\nC2,y\n',
        "\nlonely\ntwo,fields\n",
        "customerid,gender\nC3,carriage\rreturn\n" + 'C4,"' + 'long "" ' * 5000 + '"\n',
    ]
    contents.append(contents[3])
    return [
        {"path": f"raw/{n}.csv", "landed_at": day(n % 3), "content": text}
        for n, text in enumerate(contents)
    ]


def _generate_channel_lines(rng: random.Random) -> list[dict]:
    def generate_line() -> str | None:
        label = rng.choice(
            ["0", "0", "1", "1", "1.0", "-0", "+1e0", "2", "Yes", "", " 1"]
        )
        features = [
            rng.choice(["", "0", "1", "2.5", "1.2E1", "-.5", "3.", "1e999"])
            for _ in range(15)
        ]
        last_feature = rng.choice(
            ["1"] * 12
            + ["", "True", "1 ", "1\n", "1d", "NaN", ".", '"1"', "\u0661", "1,1"]
        )
        return rng.choice(
            [",".join([label, *features, last_feature])] * 12
            + [None, "", "1,2", "," * 30_000]
        )

    return [
        {
            "line_id": n,
            "channel": rng.choice(["train", "train", "validation", "Train "]),
            "line": generate_line(),
        }
        for n in range(300)
    ]


def _generate_model_nodes(rng: random.Random) -> list[dict]:
    splits = [
        ("tenure", 12.0),
        ("monthlycharges", 70.0),
        ("totalcharges", 0.0),
        ("paperless", 0.5),
        ("supportcalls", 2.0),
    ]
    indicators = [
        "contract_Monthly",
        "tenure_group_5+yr",
        "servicearea_",
        "paymentmethod_a.b`c",
        "paymentmethod_Gone",
    ]
    splits += [(name, 0.5) for name in indicators] + [
        ("gender_Male", 1.0),
        ("partner_Yes", -1.0),
    ]
    nodes = []
    for tree_no, depth in {1: 3, 2: 0, 5: 7, 6: 2, 40: 4}.items():
        stack = [1]
        while stack:
            node_no = stack.pop()
            node = {
                "tree_no": tree_no,
                "node_no": node_no,
                "node_value": rng.randint(-40, 40) / 32,
            }
            if node_no.bit_length() <= depth and (node_no == 1 or rng.random() < 0.8):
                feature, threshold = rng.choice(splits)
                node |= {
                    "feature": feature,
                    "threshold": threshold,
                    "missing_left": rng.random() < 0.5,
                }
                stack += [2 * node_no, 2 * node_no + 1]
            nodes.append(node)
    # Splits with a null threshold or no default direction for missing values.
    incomplete_splits = [(None, True), (None, False), (None, None), (70.0, None)]
    for tree_no, (threshold, missing_left) in enumerate(incomplete_splits, start=50):
        split = {
            "feature": "monthlycharges",
            "threshold": threshold,
            "missing_left": missing_left,
        }
        nodes.append({"tree_no": tree_no, "node_no": 1, "node_value": 0.0, **split})
        nodes += [
            {"tree_no": tree_no, "node_no": node_no, "node_value": node_no / 8 - 0.3125}
            for node_no in (2, 3)
        ]
    # Nodes below a leaf are unreachable and must be ignored.
    return nodes + [
        {"tree_no": 2, "node_no": node_no, "node_value": 9.0} for node_no in (2, 3)
    ]


def build_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    ids = [HOT_ID, *(f" C{n} " if n % 9 == 0 else f"C{n}" for n in range(130))]
    return {
        "raw_customers": [random_customer(rng, customer_id) for customer_id in ids],
        "customer_updates": _generate_updates(rng),
        "score_log": _generate_score_log(rng),
        "landing_files": _generate_uploads(rng),
        "channel_lines": _generate_channel_lines(rng),
        "model_nodes": _generate_model_nodes(rng),
    }
