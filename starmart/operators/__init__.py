"""Generic DataFrame operators.

cleanse: fill, rename and project, filter, deduplicate.
conform: size-checked key sets, semi-join conformance, flags, rejected rows, orphans, integrity.
lookup: attach lookup values without multiplying rows.
profile: NULL, duplicate and key-uniqueness profiles.
reuse: opt-in persistence and independent actions run side by side.
sampling: limits, previews, row counts, samples and sample exports.
"""
