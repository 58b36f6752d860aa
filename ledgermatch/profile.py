"""Labels, aliases and tokens of the server-inventory profile.

Every value here is data the engine matches against: the labels used by the
passport and sizing documents, the recognised header aliases, the sheet's
required headers and the tokens a spreadsheet reader treats as missing.
"""

from __future__ import annotations

# Python's 29 whitespace characters (those for which str.isspace() is true), as one
# regex character class that Spark (Java regex) and DuckDB (RE2) read identically.
WS = r"[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

# The same 29 characters as a plain string, for character-set functions (btrim, translate).
WS_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Labels of the nested passport document, in the order the document nests them.
SECTION_LABEL = "Раздел"
GROUPS_LABEL = "Данные"
COMPONENT_LABEL = "Наименование"
ROLE_LABEL = "Роль"
VMS_LABEL = "ВМ"
NAME_LABEL = "Имя сервера"
IP_LABEL = "IP адрес"
SIZING_LABEL = "Сайзинг"

# Provenance labels: the prefix of a passport record's, before its section's title, and a sheet record's.
SECTION_SOURCE_PREFIX = "Раздел: "
SHEET_SOURCE = "Excel файл"

# Required sizing-sheet headers (after stripping), in the order errors name them.
SHEET_NAME_HEADER = "Имя сервера"
SHEET_SIZING_HEADER = "Сайзинг\ncpu/ram/hdd sys/hdd app"
SHEET_IP_HEADER = "IP адрес"
REQUIRED_SHEET_HEADERS = (SHEET_NAME_HEADER, SHEET_SIZING_HEADER, SHEET_IP_HEADER)
SHEET_FIELDS = (("server_name", SHEET_NAME_HEADER), ("sizing", SHEET_SIZING_HEADER), ("ip", SHEET_IP_HEADER))

# Name of the data sheet inside a sizing workbook.
SIZING_SHEET = "Support"

# Cell texts a spreadsheet reader turns into a missing value (exact, case-sensitive),
# besides the empty string.
NA_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Normalized passport header aliases per field, highest priority first.
PASSPORT_ALIASES = {
    "server_name": ("доменноеимя", "имясервера"),
    "ip": ("ipадрес", "ipaddress", "ip", "ip_адрес"),
    "sizing": ("сайзинг", "sizing"),
    "component": ("наименование",),
    "role": ("роль",),
}

# Text a missing sheet value compares as (a blank on both sides is then a mismatch).
DEFAULT_NULL_TEXT = "nan"

# Report statuses with their display rank and highlight colour.
MATCHED = "matched"
MISSING_IN_PASSPORT = "missing_in_passport"
MISSING_IN_SIZING = "missing_in_sizing"
MISSING_IN_PASSPORT_COLOR = "FFC7CE"
MISSING_IN_SIZING_COLOR = "ADD8E6"
# Highlight of a matched server's differing cell.
MISMATCH_COLOR = "FFC7CE"

# Displayed report columns with their labels, in display order.
REPORT_COLUMN_LABELS = (
    ("server_key", "Имя сервера"),
    ("sheet_ip", "IP адрес в сайзинге"),
    ("passport_ip", "IP адрес в паспорте"),
    ("sheet_sizing", "Сайзинг в сайзинге"),
    ("passport_sizing", "Сайзинг в паспорте"),
    ("passport_source", "Источник в паспорте"),
)
# Titles of the three report blocks, in display order.
REPORT_BLOCK_TITLES = (
    "Совпадающие серверы",
    "Серверы отсутствующие в паспорте",
    "Серверы отсутствующие в сайзинге",
)

# Header labels of the flat passport export, in column order.
EXPORT_LABELS = (
    ("section", "Раздел"),
    ("component", "Наименование"),
    ("role", "Роль"),
    ("server_name", "Имя сервера"),
    ("ip", "IP адрес"),
    ("sizing", "Сайзинг"),
)

# Widest colspan accepted in a passport table; wider ones quarantine the page.
MAX_COLSPAN = 1000
