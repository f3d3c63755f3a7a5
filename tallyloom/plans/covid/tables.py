"""Schemas of the two COVID input tables. Both should be unique on location and date, but this is not assumed."""

from tallyloom.sources.tables import InputTable

PANEL_KEY = ["location", "date"]

DEATHS = InputTable(
    "covid_deaths",
    {
        "iso_code": "string",
        "continent": "string",
        "location": "string",
        "date": "date",
        "population": "double",
        "total_cases": "double",
        "new_cases": "double",
        "total_deaths": "double",
        "new_deaths": "double",
        "received_at": "timestamp_ntz",
    },
)

VACCINATIONS = InputTable(
    "covid_vaccinations",
    {
        "iso_code": "string",
        "continent": "string",
        "location": "string",
        "date": "date",
        "new_vaccinations": "string",
        "received_at": "timestamp_ntz",
    },
)
