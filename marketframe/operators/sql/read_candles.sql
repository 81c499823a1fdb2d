-- All daily candles.
SELECT ticker, timeframe, ts, open, high, low, close, volume FROM candles WHERE timeframe = 'daily'
