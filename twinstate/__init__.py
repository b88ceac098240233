"""twinstate: a PySpark engine for device digital twins.

It decodes and validates keyed JSON telemetry of a turbine fleet, turns
dangerous wind readings into shutdown commands, keeps each turbine's last
desired and last reported state (its twin), publishes the twin after every
accepted input, and expires twins whose last report went stale.  Every job
is a DataFrame-to-DataFrame function that runs as a batch job or, where it
keeps state, as a Structured Streaming query.
"""

__version__ = "0.1.0"
