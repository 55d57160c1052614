-- Independent 24-hour long or short trades from stored probabilities.
WITH @bars, @trades
SELECT * FROM trades
