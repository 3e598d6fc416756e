"""viewdelta: keep multi-table join results fresh by recomputing only what a change reaches.

The package is organised as plain functions from DataFrames to DataFrames:

* ``viewdelta.sources``   – reading tables, change logs and workflow documents; sinks.
* ``viewdelta.functions`` – column expressions (key encoding, fingerprints, key checks).
* ``viewdelta.operators`` – generic building blocks: change cut-offs, key projections,
  delta joins, closure (change propagation), connected components, audits.
* ``viewdelta.plans``     – the procurement refresh jobs built from those blocks.
* ``viewdelta.streaming`` – the same work driven by change logs read as streams.
"""

__version__ = "0.1.0"
