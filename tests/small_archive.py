"""A synthetic archive of ten respondents, small enough to compute expected results by hand."""

from datetime import date

# A and B use a yes/no scale. C uses a ten-point scale and has the same wave number and date as B.
A, B, C = "SV3001", "SV4000", "SV5140"
DATES_A = (1996, "9.1", date(1996, 5, 14))
DATES_B = (2004, "60", date(2004, 5, 14))

# Maps (wave, variable) to (label, response codes for respondents 1, 2, 3, ...).
VARIABLES = {
    (A, "c"): ("ISO CODE", ["PL", "PL", "PL", None]),
    (A, "w"): ("WEIGHT", ["1", "3", "4", "5"]),
    (A, "lr"): ("LEFT-RIGHT PLACEMENT", ["2", "8", "12", "5"]),
    (A, "t"): ("TRUST IN COURTS", ["1", "2", "3", "1"]),
    (B, "c"): ("ISO CODE", ["PL", "PL", "CZ", "CZ"]),
    (B, "lr"): ("LEFT-RIGHT PLACEMENT", [None, "12", "6", "6"]),
    (B, "t1"): ("TRUST IN COURTS", ["1", "1", "2", "7"]),
    (B, "t2"): ("TRUST IN THE COURTS", ["1", "2", None, None]),
    (B, "t3"): ("TRUST IN PRESS", [None, None, "1", None]),
    (B, "x"): ("TRUST IN DIRECTORS", []),
    (C, "c"): ("ISO CODE", ["PL", "PL"]),
    (C, "t"): ("TRUST IN COURTS", ["10", "4"]),
    (C, "sex"): (None, ["2", None, "1"]),
}
ARCHIVE = {
    "var_dictionary": [
        (*key, label, pos) for pos, (key, (label, _)) in enumerate(VARIABLES.items())
    ]
    * 2,
    "responses": [
        (wave, caseid, name, code)
        for (wave, name), (_, codes) in VARIABLES.items()
        for caseid, code in enumerate(codes, start=1)
    ],
    "value_labels": [
        (A, "t", "1", "Yes "),
        (A, "t", "3", "DK"),
        (B, "t1", "1", "YES"),
        (C, "t", "10", "Full"),
        (C, "t", "2", "Low"),
    ],
    "survey_waves": [
        (A, "core", "9.1", "May 1996"),
        (B, "core", "60", "May 2004"),
        (C, "core", "60", "May 2004"),
    ]
    * 2,
    "countries": [("PL", "Polonia", "east", 30), ("CZ", "Bohemia", "east", 10)],
    "crosswalk_edits": [
        (1, C, "sex", "1", "sex", "male", False),
        (2, C, "sex", "2", "sex", "female", False),
    ],
    "label_rules": [
        (1, "weight", "WEIGHT"),
        (2, "stem", "trust in"),
        (3, "exclude", "REC"),
    ],
}
