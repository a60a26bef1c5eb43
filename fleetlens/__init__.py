"""fleetlens: Spark jobs for shared scooter and e-bike fleet analytics.

The package turns GBFS feed polls (vehicle positions, hub availability, hub
catalogue, tariffs) into layered tables - bronze rows, silver facts and rides,
gold marts - and answers fleet questions over them: which hubs run dry, how
healthy the batteries are, what each hour earns and which hub-to-hub flows are
strongest.

Sub-packages:

* :mod:`fleetlens.functions` - Column helpers (clocks, distances, cells)
* :mod:`fleetlens.sources`   - feed schemas, landed tables, JSON bodies, built tables
* :mod:`fleetlens.operators` - reusable DataFrame operators (islands, snapping, tariffs)
* :mod:`fleetlens.plans`     - the datasets and reports composed from them
* :mod:`fleetlens.streaming` - continuous ingestion and live marts
* :mod:`fleetlens.jobs`      - runnable entry points taking (spark, landing root)
"""

__version__ = "0.1.0"
