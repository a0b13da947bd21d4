"""Explicit schemas. Skipping inference saves a pass over the data and keeps sparse files readable."""

PERSON_KEY = ["name", "last_name"]
# Break ties between persons by surname, then given name, both ascending.
PERSON_ORDER = ["last_name", "name"]
PUBLICATION_PROPERTIES = [
    "title",
    "report_number",
    "update_date",
    "n_pages",
    "n_figures",
]

CATEGORY = "code string, name string"
PUBLICATION = "doi string, report_number string, title string, update_date date, n_pages int, n_figures int"
PERSON = "name string, last_name string"
CATEGORY_EDGE = "doi string, code string"
PERSON_EDGE = "name string, last_name string, doi string"
CHANGE = (
    "run_no int, kind string, doi string, code string, name string, last_name string, title string, "
    "report_number string, update_date date, n_pages int, n_figures int, action string"
)
REDIRECT = (
    "kind string, doi string, name string, last_name string, "
    "survivor_doi string, survivor_name string, survivor_last_name string"
)

# The dump record fields that the jobs use, under their source names.
DUMP_RECORD = (
    "id string, doi string, title string, `report-no` string, update_date string, categories string, "
    "comments string, submitter string, authors_parsed array<array<string>>"
)
# Maps column names to their hyphenated field names in the dump.
DUMP_FIELD_ALIASES = {"report_no": "report-no", "journal_ref": "journal-ref"}

# A staged record has an optional arrival sequence number.
STAGED_RECORD = f"seq bigint, {DUMP_RECORD}"

# A line's position in a set of files; sorting by it restores the original line order.
ORIGIN = "struct<file:string,block:bigint,line:bigint>"

HANDOFF_RECORD = (
    "seq bigint, doi string, title string, report_number string, update_date string, "
    "categories array<string>, n_pages int, n_figures int, "
    "authors array<struct<name:string,last_name:string>>, submitter struct<name:string,last_name:string>"
)

DUMP_LINE = "line_offset bigint, line_text string"
RAW_RECORD = (
    "seq bigint, chunk_no bigint, id string, submitter string, authors string, title string, "
    "comments string, journal_ref string, doi string, report_no string, categories string, license string, "
    "abstract string, versions array<struct<version:string,created:string>>, update_date string, "
    "authors_parsed array<array<string>>"
)
TAXONOMY_PAGE = "chunk_no bigint, html string"
TAXONOMY_ENTRY = "entry_no bigint, code string, name string"
