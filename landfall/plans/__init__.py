"""The jobs: each takes a Spark session and the lake's root folder(s)."""
