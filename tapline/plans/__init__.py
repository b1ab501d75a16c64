"""The daily load's stages and the reports built on them.

Every job here has a form that takes DataFrames (for reuse and tests) and a
form that takes ``(spark, sources_folder)``, reading the source tables by
name from that folder.
"""
