"""Input tables for crop yield observations (typed and as raw CSV lines) and prediction requests."""

from tallyloom.ml.problem import RegressionProblem
from tallyloom.sources.csv_files import read_lines
from tallyloom.sources.tables import InputTable

# Observation schema, in CSV column order. Yield is in hectograms per hectare.
OBSERVATION_COLUMNS = {
    "area": "string",
    "item": "string",
    "year": "int",
    "hg_ha_yield": "bigint",
    "average_rain_fall_mm_per_year": "double",
    "pesticides_tonnes": "double",
    "avg_temp": "double",
}

YIELD_PROBLEM = RegressionProblem(
    id_column="row_id",
    numeric=["year", "average_rain_fall_mm_per_year", "pesticides_tonnes", "avg_temp"],
    categorical=["area", "item"],
    label="hg_ha_yield",
)

# ``row_id`` and ``line_id`` are unique and increase in file order.
OBSERVATIONS = InputTable("crop_yield", {"row_id": "bigint", **OBSERVATION_COLUMNS})
CSV_LINES = InputTable(
    "crop_csv_lines",
    {"line_id": "bigint", "file_name": "string", "line": "string"},
    read_files=read_lines,
)
# Requests with the same id are retries and are exact duplicates.
REQUESTS = InputTable(
    "crop_requests",
    {
        "request_id": "bigint",
        **{name: OBSERVATION_COLUMNS[name] for name in YIELD_PROBLEM.features},
    },
)
