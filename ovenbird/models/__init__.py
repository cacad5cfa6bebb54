"""Forecasting, classification and clustering models trained on sales, orders and ledger data."""
