"""Sequence-record header fields as built-in regular-expression expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header layout, matched from the first character: db|accession|entry_name protein name
# OS=organism OX=taxon GN=gene PE=evidence SV=version (anything after SV's digits ignored).
HEADER_PATTERN = r"^(\w+)\|(\w+)\|(\S+)\s+(.+?)\s+OS=(.+?)\s+OX=(\d+)\s+GN=(\S+)\s+PE=(\d+)\s+SV=(\d+)"
HEADER_FIELDS = ["db", "accession", "entry_name", "protein_name", "organism", "tax_id", "gene_name", "pe", "sv"]


def parse_header(header: str | Column) -> list[Column]:
    """The nine header fields plus ``raw_header``.

    A header that does not match (for example one without ``GN=``) gives nulls
    for the nine fields and keeps the whole header in ``raw_header``.
    """
    h = F.col(header) if isinstance(header, str) else header
    matched = h.rlike(HEADER_PATTERN)
    fields = [F.when(matched, F.regexp_extract(h, HEADER_PATTERN, i + 1)).alias(name)
              for i, name in enumerate(HEADER_FIELDS)]
    return fields + [F.when(~matched, h).alias("raw_header")]
