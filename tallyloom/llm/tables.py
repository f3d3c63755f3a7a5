"""Input table definitions for the corpus jobs."""

from tallyloom.sources.tables import InputTable

DOCUMENTS = InputTable(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
)
LABELS = InputTable("labels", {"doc_id": "bigint", "toxic": "int"})
PAGES = InputTable("pages", {"page_id": "bigint", "url": "string", "html": "string"})
