"""Table schemas for the training corpus."""

from macadam.spec import TableSpec, parse_schema

DOCUMENTS = TableSpec(
    "documents",
    parse_schema(
        "doc_id bigint, text string, lang string, source string, n_chars bigint"
    ),
)
LABELS = TableSpec("labels", parse_schema("doc_id bigint, quality int, toxic int"))
BENCHMARK = TableSpec("benchmark", parse_schema("item_id bigint, text string"))
PAGES = TableSpec("pages", parse_schema("page_id bigint, url string, html string"))
CONVERSATIONS = TableSpec(
    "conversations",
    parse_schema("conv_id bigint, turn bigint, role string, text string"),
)
