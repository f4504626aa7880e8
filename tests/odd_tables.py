"""Builders for edge-case test datasets. All changes to the rows are synthetic."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from stayline.sources.tables import SCHEMAS

MODEL_TABLES = ("scoring_runs", "saved_rates", "linear_models", "forest_trees")

# Deliberately corrupted export files.
EDGE_CASE_EXPORTS = {
    "reordered.csv": [
        '"CREDIT_LIMIT",gender,Gender,customer_id,"a ""note"", quoted",Customer Age,İncome_Category,card_category',
        '" 1.5e3 ","F",M,007,"x,y",40,a,"Reserve ""Onyx"""',
        "1.,NA,M,1,,,,",
        '.5,"N/A"',
        '"",""""',
        "1e999,F",
        "1d,F",
        "0x10,F",
        "Infinity,F",
        "١٢,F",
        "-NaN, NA",
        "1,F,M,1234567890123456789",
        "12k,F,M,-1",
        "1,F,M,1,2,3,4,5,6",
        '1,"F"x',
        '1,F"',
        '1,"unclosed',
        "",
        ",",
        " ",
        '2,"' + 'long ""note"", ' * 20_000 + '"',
        '3,"' + "never closed " * 20_000,
    ],
    "bad_header.csv": ['gender,"credit_limit', "F,1", "", '"x'],
    "only_header.csv": ["gender,,credit_limit"],
    "empty_header.csv": ["", "a", "a,b"],
    "whole_numbers.csv": [
        "a,b,c",
        " -12 ,999999999999999999,1000000000000000000",
        "+3,,4",
    ],
}


def _replace_where(table: pa.Table, column: str, mask: np.ndarray, value) -> pa.Table:
    values = [
        value if selected else original
        for selected, original in zip(mask, table[column].to_pylist(), strict=True)
    ]
    return table.set_column(
        table.column_names.index(column), column, pa.array(values, table[column].type)
    )


def _inject_invalid_values(
    table: pa.Table, protected_columns: tuple[str, ...], rng: np.random.Generator
) -> pa.Table:
    """Inject nulls into all unprotected columns, plus NaN and infinities into the floating-point ones."""
    for field in table.schema:
        if field.name not in protected_columns:
            invalid_values = (
                [None, np.nan, np.inf, -np.inf]
                if pa.types.is_floating(field.type)
                else [None]
            )
            for value in invalid_values:
                table = _replace_where(
                    table, field.name, rng.random(len(table)) < 0.005, value
                )
    return table


def _with_hot_key(table: pa.Table, column: str, rng: np.random.Generator) -> pa.Table:
    return _replace_where(
        table,
        column,
        rng.random(len(table)) < 1 / 3,
        table[column].drop_null()[0].as_py(),
    )


def _make_edge_case_feed(
    table: pa.Table,
    id_column: str,
    protected_columns: tuple[str, ...],
    hot_key_column: str,
    rng,
) -> pa.Table:
    """Return a feed with invalid values and a hot key, where duplicates of one row make up a third of the rows."""
    unique_rows = table.take(
        np.unique(table[id_column].to_numpy(), return_index=True)[1]
    )
    unique_rows = _inject_invalid_values(
        _with_hot_key(unique_rows, hot_key_column, rng),
        (id_column, *protected_columns),
        rng,
    )
    return unique_rows.take(
        np.r_[
            np.arange(len(unique_rows)),
            rng.integers(0, len(unique_rows), 50),
            np.full(len(unique_rows) // 2, 7),
        ]
    )


def _append_edge_case_exports(table: pa.Table) -> pa.Table:
    lines = [
        (name, line_no, text)
        for name, texts in EDGE_CASE_EXPORTS.items()
        for line_no, text in enumerate(texts, 1)
    ]
    lines.append(("no_header.csv", 2, "F,1"))
    rows = [
        dict(zip(table.column_names, (-i, *line), strict=True))
        for i, line in enumerate(lines, 1)
    ]
    return pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Write the tables in random row order across several files, with nulls, duplicates, hot keys and extreme IDs."""
    rng = np.random.default_rng(0)
    tables = {name: pq.read_table(f"{source_dir}/{name}.parquet") for name in SCHEMAS}
    accounts = _with_hot_key(
        _with_hot_key(tables["card_accounts"], "branch_code", rng), "customer_id", rng
    )
    ids = accounts["row_id"].to_numpy()
    accounts = accounts.set_column(
        0, "row_id", pa.array(np.where(ids % 2, 2**62 + ids, -(ids**3)))
    )
    accounts = _replace_where(
        accounts, "dependent_count", np.ones(len(accounts), bool), 2
    )
    accounts = _replace_where(
        accounts, "gender", rng.random(len(accounts)) < 0.02, 'it\'s "odd" \\ \0 😀'
    )
    tables |= {
        "card_accounts": _inject_invalid_values(accounts, ("row_id",), rng),
        "account_updates": _make_edge_case_feed(
            tables["account_updates"], "update_id", ("received_at",), "customer_id", rng
        ),
        "prediction_log": _make_edge_case_feed(
            tables["prediction_log"],
            "prediction_id",
            ("run_id", "logged_at"),
            "run_id",
            rng,
        ),
        "account_csv": _append_edge_case_exports(tables["account_csv"]),
    }
    for name, table in tables.items():
        (output_dir / f"{name}.parquet").mkdir()
        for part, row_indices in enumerate(
            np.array_split(rng.permutation(len(table)), 3)
        ):
            pq.write_table(
                table.take(row_indices),
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the saved model and run tables, and write empty account, export, update and prediction tables."""
    for name in SCHEMAS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table if name in MODEL_TABLES else table.slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
