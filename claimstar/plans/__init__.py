"""The jobs.

A job takes a session and the folder that holds the input tables, and returns a DataFrame. Jobs that
write also take a ``location``; without one they write to the scratch folder, as a trial run.
"""
