"""Default job parameters."""

# Field of study for single-field reports and graphs.
FIELD = "Computer Science"

# Filter applied when counting co-author edges, and the fields whose overlap is measured.
EDGE_FILTER = "relationship = 'Economics'"
SHARED_FIELDS = ("Economics", "Marketing")

# Models train on papers published before this year; the rest are held out for evaluation.
HOLDOUT_YEAR = 2020

# Arrival timestamps that split catalog updates into delivery batches.
DELIVERY_CUTOFFS = ("2025-02-01T00:00:00+00:00",)

# Reports that measure time spans treat years outside this range as unknown: 0, 1900 and 9999 are placeholders.
EARLIEST_YEAR = 1901
LATEST_YEAR = 2050
