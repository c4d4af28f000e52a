"""Batch jobs that publish tables.

Each job writes to ``output_dir`` and returns its main result read back from there. If it is
omitted, the job does a trial run in a work directory that is deleted when the application ends.
Input files are never modified, and an interrupted job is safe to rerun.
"""
