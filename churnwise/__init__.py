"""churnwise: churn analytics for a health-rewards app, written as Spark DataFrame jobs.

From page-view logs, a page catalogue, daily member snapshots and mission point awards the
package builds next-month churn labels, user-month and session feature tables, and comparisons
of retained and churned members. Every operator is a function from DataFrames to a DataFrame;
``churnwise.plans.jobs`` wires them to the input tables of a data folder.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
