"""dosetrail: turn wide, ';'-terminated dosing-machine logs into analysis-ready tables on Spark.

The package reads a landing zone of machine logs (as a line table plus a file listing, or as a
real directory tree), infers each file's layout from its own header, unpivots the repeating
column blocks into the malfunction, configuration-change and seam tables, reports blank and
malformed records, and loads new files incrementally. Everything is expressed with DataFrame
operations so Catalyst plans one job over all files instead of one job per file.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
