"""Structured Streaming jobs over the movement ledger."""

from stockmart.streaming.balance import read_balances, run_stream_stock_balance, stock_balance_stream
from stockmart.streaming.ingest import MOVEMENT_TEXT_SCHEMA, ingest_movement_files

__all__ = [
    "MOVEMENT_TEXT_SCHEMA",
    "ingest_movement_files",
    "read_balances",
    "run_stream_stock_balance",
    "stock_balance_stream",
]
