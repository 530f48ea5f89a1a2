"""Batch jobs that build and maintain the parliament database.

Each job takes a SparkSession and the raw table directory. Jobs that publish also take ``target``, the warehouse
directory, and return their main table as read back from it. Without a target, they write to scratch storage.
"""
