"""spokes: a PySpark pipeline for shared-mobility data.

It lands station, bike, rider and trip files with lineage, validates and
deduplicates them, keeps a curated trip fact with slowly changing rider history,
flags anomalous trips, masks personal data, audits every load and reports
revenue, engagement, availability and fleet-health metrics.
"""
