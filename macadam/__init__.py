"""Bronze, silver and gold data jobs on Apache Spark.

The building blocks live in ``functions``, ``operators``, ``sources``, ``plans``, ``streaming`` and
``ml``. The packages ``accidents``, ``taxi``, ``realestate`` and ``films`` compose them into jobs
and analyses for four datasets.
"""

__version__ = "0.1.0"
