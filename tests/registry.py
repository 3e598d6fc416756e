"""Look up a job function of (spark, data_dir) by query name across the plan modules."""

from viewdelta.__main__ import jobs

JOBS = jobs()


def job(name: str):
    return JOBS[name]
