"""cohortlens: coverage and data-quality analytics for record-linked cohorts on Spark.

A census-based person file is linked to death registrations, hospital
episodes and a linkage register. The library measures how well that cohort
covers the real population: the share of deaths and hospital patients found
in it, how many members are alive at each mid-year against official
estimates, how people pass the inclusion criteria, and how well hospital
episodes are coded. Every analysis is a lazy DataFrame plan built from
Spark's own functions, so Catalyst can prune, push down and plan it.
"""

from cohortlens.config import StudyConfig

__version__ = "0.1.0"

__all__ = ["StudyConfig", "__version__"]
