"""Reference readers that parse the current wave files sequentially with pandas and the standard library."""

import csv
import io
import re
from decimal import Decimal

import pandas as pd

from tests.support import connect_duckdb, read_input_rows
from wavepool.definitions import load_sql_definitions


def as_text(value):
    if isinstance(value, str):
        return value
    return (
        None if pd.isna(value) else format(Decimal(repr(float(value))).normalize(), "f")
    )


def to_long_rows(archive_id, codes_by_var):
    return [
        (archive_id, caseid, name, code)
        for name in codes_by_var
        for caseid, code in enumerate(codes_by_var[name], 1)
    ]


def read_current_contents(input_dir, file_format):
    contents = {
        row["file_path"]: row["content"]
        for row in read_input_rows(input_dir, "wave_files")
    }
    with connect_duckdb(input_dir) as connection:
        current_files = connection.sql(
            load_sql_definitions()["discover_wave_files"]
        ).fetchall()
    return {
        wave: contents[path]
        for wave, path, actual_format, *_ in current_files
        if actual_format == file_format
    }


def read_stata_files(input_dir):
    """Return the responses, dictionary rows and value labels from the Stata files."""
    responses, dictionary, value_labels = [], [], []
    for wave, content in read_current_contents(input_dir, "dta").items():
        if not content.endswith(b"</stata_dta>"):
            continue
        with pd.read_stata(
            io.BytesIO(content), convert_categoricals=False, iterator=True
        ) as reader:
            pdf, var_labels, label_sets = (
                reader.read(),
                reader.variable_labels(),
                reader.value_labels(),
            )
        label_set_names = content.split(b"<value_label_names>")[1]
        for index, name in enumerate(pdf):
            responses += to_long_rows(wave, {name: map(as_text, pdf[name])})
            dictionary.append((wave, name, var_labels[name] or None, index + 1))
            label_set = label_sets.get(
                label_set_names[129 * index :].split(b"\0")[0].decode(), {}
            )
            value_labels += [
                (wave, name, str(code), text) for code, text in label_set.items()
            ]
    return responses, dictionary, value_labels


def read_csv_exports(input_dir):
    """Return the responses from the CSV files."""
    responses = []
    for wave, content in read_current_contents(input_dir, "csv").items():
        header, *records = csv.reader(io.StringIO(content.decode(), newline=""))
        responses += [
            (wave, caseid, name, re.sub(r"\A(-?\d+)\.0+\Z", r"\1", field) or None)
            for caseid, record in enumerate(records, 1)
            if len(record) == len(header)
            for name, field in zip(header, record)
        ]
    return responses


def read_reference_tables(input_dir):
    """Build the expected input tables from the Stata and CSV files."""
    responses, dictionary, value_labels = read_stata_files(input_dir)
    return {
        "responses": responses + read_csv_exports(input_dir),
        "var_dictionary": dictionary,
        "value_labels": value_labels,
    }
