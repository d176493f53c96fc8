"""The CSV form of raw inputs, reject sets and exports.

Files have a header, fields with commas, quotes or line breaks stand in
quotes, and a quote inside such a field is doubled.  Text keeps its outer
spaces.  A record may span lines, so one task reads a file from its start to
its end: deliver large tables as many files.
"""

from __future__ import annotations

FORMAT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
RECORDS_SPAN_LINES = {"multiLine": "true"}
