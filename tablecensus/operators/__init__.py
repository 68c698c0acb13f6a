"""Job logic as DataFrame transformations, independent of input and output paths.

Generic building blocks
    ``skew``, ``sequences``, ``graphs``, ``classifier``
Input views
    ``declarations`` (system catalogs), ``landed`` (exported rows), ``runs`` (historical records)
Extraction and staging
    ``extraction``, ``fleet``, ``work_lists``, ``key_ranges``, ``samples``, ``landing``, ``staging``, ``exports``
Change tracking
    ``inventory``, ``evolution``, ``monitoring``, ``growth``
Data profiling
    ``profiles``, ``typed_profiles``, ``conformance``, ``fill_rates``, ``inclusions``
Table discovery and relationships
    ``search``, ``naming``, ``similarity``, ``links``, ``importance``, ``stewardship``
Machine learning
    ``tagging``, ``time_column_choice``, ``subject_areas``
"""
