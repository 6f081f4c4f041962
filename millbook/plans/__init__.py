"""Report execution: run parameters, incremental filters and table loading."""

from millbook.plans.report import Report
from millbook.plans.run import DEFAULT_RUN_DATE, Run

__all__ = ["DEFAULT_RUN_DATE", "Report", "Run"]
