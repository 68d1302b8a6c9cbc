"""plazas: labour-demand analytics over job-vacancy postings, built on Spark.

The package turns raw vacancy deliveries and the scraper feed into the tables a
labour-market dashboard reads: typed vacancies, headline figures per country,
area and education level, monthly trends, top skills and title phrases, skill
association rules, training-program slices and map-ready regional counts.

Layout:

* ``sources``   -- readers with explicit schemas, feed parsing, workbook ingest,
                   and the folder-per-load table store.
* ``functions`` -- ``Column`` expressions (parsing, education normalisation,
                   skill splitting, title tokenisation).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (ranking, slices,
                   maps, rule mining, data quality, sketches, classification).
* ``plans``     -- named jobs that read a data folder and return a report.
* ``streaming`` -- Structured Streaming jobs over the scraper feed.
"""

__version__ = "0.1.0"
