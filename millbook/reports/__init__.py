"""Reports, organized by business area.

Every query has the signature ``(spark, source, **options)``, where ``source`` is a directory of extracts or a
``Sources``. All accept ``run_date`` and ``rules``; those that persist a table also accept ``target_dir`` and
``full_refresh``. Unless documented otherwise, source rows are not deduplicated, null measures count as 0 and codes
must match exactly.

Each query has a ``.sql`` file of the same name with a plain SQL reference implementation. The tests verify that both
return the same rows.
"""
