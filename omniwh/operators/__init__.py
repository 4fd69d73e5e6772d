"""Generic table operators: versions, numbering, upserts, validation, gap filling."""
