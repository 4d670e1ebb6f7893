"""Generate a small archive of dirty data with many edge cases.

All data is synthetic, including the malformed strings and corrupt files.
"""

from datetime import datetime, timedelta
from random import Random

from tests.stata_files import MISSING_BYTE, MISSING_DOUBLE, Variable, build_stata_file

AVAILABLE_WAVES = [
    "SV2000",
    "SV3000",
    "SV3580",
    "SV5140",
    "SV5460",
    "SV5620",
    "SV6870",
    "SV7001",
]
AVAILABLE_WAVES += ["SV7002", "SV7003", "SV7005", "SVż", "SV￮", "SV\U0001f600"]

TIMEFRAMES = [
    "March-April 1995",
    "December-January 1996",
    "October - November\t1997",
    "Spring 1996",
    "May 2004",
    "May 2004",
    "December 2008-January 2009",
    "12-28 March 2010",
    "June–July 2011",
    "May-Jun-July 20123",
    "February",
    "May 1228",
    None,
]
ROLE_LABELS = [
    "LEFT-RIGHT PLACEMENT",
    "COUNTRY ISO CODE",
    "SAMPLE WEIGHT (AGE + SEX)",
    "Respondent ID",
    "TRUST IN INSTITUTIONS: THE PRESS",
    "RELY ON: NEWSPAPERS",
    "QA6_1 TRUST IN PARLIAMENT",
]
OTHER_LABELS = [
    "LEFT-RIGHT PLACEMENT",
    "LEFT-RIGHT PLACEMENT ",
    "left-right placement",
    "POOLED WEIGHT",
    "CASE KEY BY ISO REGION",
    "TRUST IN ISO BODIES",
    "TRUST",
    "TRUST: COUNTRY",
    "TRUST WEIGHT",
    "TRUST LRSCALE",
    "TRUST IN DIRECTORS",
    "TRUST IN CABINET (10P-SCALE)",
    "\vTRUST IN   RADIO & TV\t",
    "TRUST IN PARLIAMENT ",
    "TRUST IN PRÉFECTURE",
    "TRUST IN ADVICE\n",
    "TRUST IN ADVICE",
    'ŁOWIĆ, "quoted" \\ and\r\nbroken\rline',
    "one two three four",
    "four three two one five",
    "One two, three four five six",
    "#NA",
    "NA",
    "?!",
    " ",
    "",
    None,
]
VARIABLE_NAMES = [
    "v1",
    "v10",
    "V2",
    "v9",
    "v9.a",
    "uniqid",
    "caseid",
    "old_id",
    "d1",
    "q_1",
    "q_1b",
    "w",
]
VARIABLE_NAMES += ["é", "x"]
CODES = ["1", "2", "3", "4"] * 8 + [
    "0",
    "5",
    "6",
    "7",
    "9",
    "10",
    "11",
    "-8",
    "5.5",
    "1.0",
    "01",
]
CODES += [
    " 1",
    "1\n",
    "+1",
    ".5",
    "5.",
    "1e0",
    "1,5",
    "٣",
    "",
    "NA",
    "NaN",
    "DK",
    None,
    None,
    None,
]
CODES += [
    "9223372036854775807",
    "9223372036854775808",
    "999999999999999999",
    "1000000000000000000",
]
COUNTRIES = ["PL"] * 6 + ["DK", "DK", "NA", "DE-E", "DE", "pl", "XX", "", None, None]
# Weights are exactly representable in floating point, so sums cancel exactly in any engine.
WEIGHTS = [
    "1",
    "2",
    "0.5",
    "1.25",
    "1.25",
    "3",
    "-1",
    "-0.5",
    "0",
    "-0.0",
    "NA",
    "NaN",
    None,
]
VALUE_LABELS = [
    "Yes",
    "yes ",
    "No",
    "No",
    "Tend to",
    "Don't know",
    "NATIONAL",
    "dk",
    "Inap.",
    "",
]
RULES = [
    ("weight", "POOLED WEIGHT", None),
    ("weight", "SAMPLE WEIGHT (AGE + SEX)", None),
    ("id", "respondent id|case key", None),
    ("exclude", "(REC)", None),
    ("exclude", "ADVICE$", None),
    ("stem", "trust", None),
    ("stem", "trust in institutions", None),
    ("stem", "trust in", None),
    ("stem", "rely on", None),
    ("stem", "a.c(", None),
    ("rewrite", "^cabinet$", "natl_govt"),
    ("rewrite", "^parliament$", "natl_parliament"),
    ("rewrite", "^natl_", "national_"),
    ("rewrite", "^(news)?papers$", "press"),
    ("rewrite", "(pr)é", "$1\\e"),
    ("rewrite", "_bodies$", None),
    ("concept", "trust|rely on", "trust"),
    ("concept", "^trust in", "trust"),
    ("concept", "łowić", "local"),
    ("concept", "placement$", "ideology"),
    ("concept", "press", None),
    ("stop", "in", None),
]
VALUE_ENTRIES = [
    "v1.[1] Left",
    "v1.[0] NA",
    "v1.[9]",
    "v1.[9] ",
    "v1.[9]x",
    "v1.[] x",
    "v1.[a b] x",
]
VALUE_ENTRIES += [
    "a.b.[-1] Inap. [see q.[2]]",
    ".[1] x.[2] y",
    "v1.[ x.[2] y",
    "v 1.[1] don't\nknow\n",
]
VALUE_ENTRIES += [
    "v1.NA",
    "a.b.NA",
    ".NA",
    "..NA",
    "v1.NA\n",
    "v1.DK",
    "w9.0.5",
    "v1.",
    ".5",
    "v1.a b",
]
VALUE_ENTRIES += ["v1.a]", "v1.\t", "HEADING", "", None]
START_TIME = datetime(2024, 3, 9, 23, 30)


def generate_dirty_tables(seed: int) -> dict[str, list]:
    """Generate rows for all input tables, keyed by table name."""
    rng = Random(seed)
    dictionary = _generate_dictionary(rng)
    responses, value_labels = _generate_responses(rng, dictionary)
    labels = ROLE_LABELS + OTHER_LABELS

    def add_duplicates(rows: list) -> list:
        all_rows = rows + rng.sample(rows, len(rows) // 5)
        return rng.sample(all_rows, len(all_rows))

    waves = [
        (
            wave,
            rng.choice(["core", "topical"]),
            rng.choice(["9.1", "10.2", "12.0", "7b", None]),
        )
        + (TIMEFRAMES[index % len(TIMEFRAMES)], rng.choice(["a, b", "", None]))
        for index, wave in enumerate(
            rng.sample([*AVAILABLE_WAVES, "SV8500"], len(AVAILABLE_WAVES) - 1)
        )
    ]
    groups = [
        (
            rng.choice([*AVAILABLE_WAVES[:6], "SV8600"]),
            rng.choice(["Politics", "Média", "Z", None]),
        )
        + (_perturb_label(rng, rng.choice(labels)),)
        for _ in range(90)
    ]
    updates = [
        (
            wave,
            release,
            name,
            rng.choice(labels[-8:]),
            rng.randrange(9),
            _random_timestamp(rng, 200),
        )
        for wave in ["SV3000", "SV7001", "SV9100", "SV9200"]
        for release in rng.sample(range(-1, 9), rng.randint(1, 4))
        for name in rng.sample(VARIABLE_NAMES[:6], 4)
    ]
    edits = [
        (
            edit_id,
            rng.choice([*AVAILABLE_WAVES[:3], "SV8000"]),
            rng.choice(VARIABLE_NAMES[:7]),
        )
        + (
            rng.choice(["1", "2", "3", "4", "", "77"]),
            rng.choice(["sex", "education", "age"]),
        )
        + (
            rng.choice(["a", "a", "b", "", None]),
            rng.random() < 0.2,
            _random_timestamp(rng, 2),
        )
        for edit_id in range(-5, 150)
    ]
    codebook_lines = [
        (line_id, rng.choice(["SV1", "SV2"]), entry, rng.choice([0, 0, 3, 40, None]))
        for line_id, entry in enumerate(VALUE_ENTRIES * 2)
    ]
    return {
        "responses": responses,
        "value_labels": value_labels,
        "var_dictionary": add_duplicates(dictionary),
        "survey_waves": add_duplicates(waves),
        "var_groups": add_duplicates(groups),
        "dictionary_updates": add_duplicates(updates),
        "crosswalk_edits": add_duplicates(edits),
        "codebook_lines": add_duplicates(codebook_lines),
        "interviews": add_duplicates(
            [_generate_interview(rng, interview_id) for interview_id in range(-20, 500)]
        ),
        "wave_files": _generate_wave_files(rng),
        "label_rules": [(10 * index, *rule) for index, rule in enumerate(RULES)][::-1],
        "countries": [
            ("PL", "Pallony", "east", 900, 0.52, 0.3, 0.35),
            ("DK", "Dalkia", "east", 100, 0.5, 0.7, 0.3),
            ("NA", "Nüaony", "south", 0, 0.5, 0.3, 0.3),
            ("DE", "Düeia", "west", 50, 1.0, 0.3, 0.3),
        ],
    }


def _generate_dictionary(rng: Random) -> list[tuple]:
    rows = []
    for wave in [*AVAILABLE_WAVES, "SV8000"]:
        labels = [label for label in ROLE_LABELS if rng.random() < 0.9]
        labels += rng.sample(OTHER_LABELS, 6) + ROLE_LABELS[:1] * (rng.random() < 0.3)
        name_label_pairs = zip(rng.sample(VARIABLE_NAMES, len(labels)), labels)
        rows += [
            (wave, name, label, rng.randrange(12)) for name, label in name_label_pairs
        ]
    return rows


def _generate_responses(
    rng: Random, dictionary: list[tuple]
) -> tuple[list[tuple], list[tuple]]:
    responses, value_labels = [], []
    for wave, name, label, _ in [
        *dictionary,
        ("SV9000", "v1", None, 1),
        ("SV3000", "zz", None, 1),
    ]:
        codes = (
            COUNTRIES
            if "ISO" in (label or "")
            else WEIGHTS if "E WEIGHT" in (label or "") else CODES
        )
        if rng.random() < 0.06:
            codes = [None]
        if wave != "SV8000" and rng.random() < 0.95:
            caseids = [
                caseid for caseid in [*range(-1, 25), 2**40] if rng.random() < 0.9
            ]
            responses += [(wave, caseid, name, rng.choice(codes)) for caseid in caseids]
        labelled_codes = rng.sample(
            ["1", "2", "3", "9", "10", "77", "DK"], rng.randrange(4)
        )
        value_labels += [
            (wave, name, code, rng.choice(VALUE_LABELS)) for code in labelled_codes
        ]
    duplicates = [
        (wave, 3000 + caseid, *rest) for wave, caseid, *rest in responses if caseid < 2
    ]
    return responses + [row for row in duplicates if row[3] is not None], value_labels


def _perturb_label(rng: Random, label: str | None) -> str | None:
    if label is None:
        return None
    return rng.choice(
        [label, label, label.title(), label[1:], label + " (NEW)", label + " (NEWER)"]
    )


def _random_timestamp(rng: Random, n_days: int) -> datetime:
    return START_TIME + timedelta(days=rng.randrange(n_days))


def _generate_interview(rng: Random, interview_id: int) -> tuple:
    interviewed_at = START_TIME + timedelta(hours=rng.randrange(60))
    delay = timedelta(
        hours=rng.choice([-1, 0, 5, 24, 30]), microseconds=rng.randrange(2)
    )
    month = rng.choice([202401, 202402, 202402, 7])
    weights = [0.5, 1.0, 1.25, 2.0, 3.0] * 2 + [0.0, -0.0, -1.0, None]
    weights += [float("nan"), float("inf"), float("-inf")]
    trust_codes = [rng.choice([1, 1, 2, 2, 3, 9, 4, None]) for _ in range(6)]
    return (
        interview_id,
        month,
        rng.choice(COUNTRIES),
        None,
        rng.choice(["visit", "phone", "web"]),
        rng.choice([interviewed_at] * 9 + [None]),
        interviewed_at + delay,
        rng.choice(weights),
        rng.choice([1, 2] * 5 + [9, None]),
        rng.choice([15, 34, 35, 54, 55, 120] * 3 + [14, 999, None]),
        rng.choice([1, 2, 3] * 4 + [8, None]),
        rng.choice([*range(13), None]),
        *trust_codes[:5],
        trust_codes[5] if month != 202401 else None,
    )


def _generate_wave_files(rng: Random) -> list[tuple]:
    def generate_dta(n_rows: int) -> bytes:
        def sample_column(values: list) -> list:
            return rng.choices(values, k=n_rows)

        variables = [
            Variable(
                "v1",
                "d",
                sample_column([7310000000001, 5.5, -3, MISSING_DOUBLE]),
                "RESPONDENT ID",
            ),
            Variable(
                "v2",
                "4s",
                sample_column(["PL", "PL", "DK", "DE-E", ""]),
                "COUNTRY ISO CODE",
            ),
            Variable(
                "v3",
                "d",
                sample_column([0.5, 2, 0, -1, MISSING_DOUBLE]),
                "POOLED WEIGHT",
            ),
            Variable("v4", "h", sample_column([0, 999])),
            Variable(
                "v5",
                "b",
                sample_column([0, 1, 10, 12, MISSING_BYTE]),
                ROLE_LABELS[0],
                "lr",
            ),
            Variable("v6", "2s", sample_column(["1", "10", "", "NA"]), ROLE_LABELS[0]),
            Variable(
                "v7",
                "b",
                sample_column([1, 2, 3, 4, MISSING_BYTE]),
                ROLE_LABELS[4],
                "trust",
            ),
            Variable(
                "v8", "b", sample_column([1, 2, MISSING_BYTE]), ROLE_LABELS[5], "trust"
            ),
            Variable("v9", "b", sample_column([1, 2, 9]), ROLE_LABELS[6], "not_stored"),
        ]
        label_sets = {
            "lr": {1: "Left", 10: "Right "},
            "trust": {-1: "Ż", 1: "Yes", 2: "No", 4: "DK"},
        }
        return build_stata_file(rng.sample(variables, len(variables) - 1), label_sets)

    valid_dta = generate_dta(20)
    files = {
        "SV3000/SV3000_v1-9-0.dta": generate_dta(5),
        "SV3000/SV3000_v1-10-0.dta": valid_dta,
        "SV3580/SV3580_v1-0-0.dta": generate_dta(25),
        "SV5460/SV5460_v1-0-0.dta": generate_dta(5),
        "SV6/SV6_v01-0-0.dta": generate_dta(3),
        "SV6/SV6_v1-0-0.csv": b"a\n1\n",
        "SV6/SV6_v1-0-0.dta": generate_dta(15),
        "SV7/SV7_v1-0-0.dta": generate_dta(0),
        "cut/cut_v1-0-0.dta": valid_dta,
        "cut/cut_v2-0-0.dta": valid_dta[:-30],
        "empty/empty_v1-0-0.dta": b"",
        "page/page_v1-0-0.dta": b"<html>Sign in</html>",
        "a_v1 (x)/a_v1 (x)_v999999999-0-0.csv": b'id,Q\r\n1.0,"x\ny"\r\n2\r\n3,\r\n',
        "SV8/SV9_v1-0-0.dta": valid_dta,
        "SV8/SV8_v1-0-0.dta.tmp": valid_dta,
        "SV8/SV8_v1-0-0.dta\n": valid_dta,
        "SV8/SV8_v1-0-0.DTA": valid_dta,
        "SV8/SV8_v1234567890-0-0.dta": valid_dta,
        "old/SV8/SV8_v1-0-0.dta": valid_dta,
    }
    return [
        (path, _random_timestamp(rng, 9), content) for path, content in files.items()
    ]
