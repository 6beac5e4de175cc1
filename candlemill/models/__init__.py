"""Models fitted to the stored candles."""
