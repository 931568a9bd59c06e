"""The reports: lazy DataFrame transformations over the workforce tables.

Modules group them by subject: ``people`` (employees alone), ``pay``
(departments and pay), ``hierarchy`` (managers), ``geography`` (places),
``hiring``, ``events`` (date-time functions) and ``loading`` (load, checks and
catalog writes).
"""
