"""Reading the exports and writing results."""

from ledgerflow.sources.exports import (
    load_inputs,
    load_outputs,
    load_transactions,
    parse_export_lines,
    read_export_text,
    read_inputs,
    read_outputs,
    read_table,
    read_transactions,
    rejected_lines,
    rejected_rows,
    valid_input_rows,
    valid_output_rows,
    valid_transaction_rows,
)
from ledgerflow.sources.sinks import (
    output_dir,
    shared_dir,
    write_key_counts,
    write_result,
)

__all__ = [
    "load_inputs",
    "load_outputs",
    "load_transactions",
    "output_dir",
    "parse_export_lines",
    "read_export_text",
    "read_inputs",
    "read_outputs",
    "read_table",
    "read_transactions",
    "rejected_lines",
    "rejected_rows",
    "shared_dir",
    "valid_input_rows",
    "valid_output_rows",
    "valid_transaction_rows",
    "write_key_counts",
    "write_result",
]
