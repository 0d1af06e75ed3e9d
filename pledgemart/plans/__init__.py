"""Jobs that load and maintain a warehouse.

Each takes an `output`, either a warehouse or its path; if omitted, the job does a trial run in a
new directory. Interrupted jobs are safe to rerun.
"""
