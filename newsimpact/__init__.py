"""newsimpact: news-impact analytics on market prices, built on Spark DataFrames.

The package turns landed news (vendor lines, search-API payloads, RSS documents) and vendor
price bars into typed tables, pairs articles with the bars around them through as-of joins,
labels the price moves, computes indicators and text features, trains MLlib models and
produces sentiment reports, trading signals and backtests - all as DataFrame plans that run
for every instrument at once.

Layout:
    functions/   Column -> Column expressions (time parsing, text, labels, probabilities)
    sources/     readers and writers for the landed tables and stored datasets
    operators/   DataFrame -> DataFrame building blocks (as-of join, indicators, splits, ...)
    plans/       end-to-end jobs over a folder of tables, one function per job
    streaming/   Structured Streaming versions of ingest, sentiment windows and labelling
"""

__version__ = "0.1.0"
