"""Coin quotes, candles and exchanges: market KPIs, daily snapshots and a warehouse."""
