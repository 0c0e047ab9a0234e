"""Reference SQL for the expected output of the revision stream once all rows are processed."""

from shoalmark.plans.common_sql import MEETS_STANDARD, percent, count_if
from shoalmark.plans.updates_sql import REVISED_METADATA

STREAM_METADATA_FORMAT = f"""
    SELECT campaignid, count(*) AS samples, {percent(count_if(MEETS_STANDARD), "count(*)")} AS metadata_format
    FROM (SELECT DISTINCT * FROM {REVISED_METADATA}) GROUP BY campaignid"""
