"""Participation analytics on Spark.

Turns the landing tables of a church participation system (people, groups,
meetings, attendance, service check-ins, decision forms, course enrolments and
volunteer shifts) into a star schema of four dimensions and six facts, checks
it, and answers dashboard questions over it. Everything is a plain function
from Spark DataFrames to a Spark DataFrame, so Catalyst plans the whole job.
"""

__all__ = ["config"]
