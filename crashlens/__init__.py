"""Road-crash analytics on Spark.

The package loads the crash extract (persons, units, charges, property-damage
notes, licence endorsements and restrictions, report requests), offers
composable DataFrame operators (repeatable de-duplication, placeholder
filtering, composite-key joins, grouped counts, top-k and rank bands) and
builds the crash reports, data-quality jobs, upserts and streaming jobs on top
of them.  Every job returns a lazy DataFrame; nothing runs at import time.
"""

__all__ = ["schema"]
