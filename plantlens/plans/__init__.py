"""Jobs: each function takes ``(spark, base)`` where ``base`` holds the lab tables, and
returns the DataFrame the job produces.  Jobs that own an output table write it under the
session's checkpoint folder and return the written table."""
