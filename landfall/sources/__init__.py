"""Table locations, CSV files, safe writes and shared scratch space."""

from landfall.sources.scratch import checkpoint_dir, materialize, scratch_root
from landfall.sources.tables import HadoopFiles, Lake, ReadOnlyWarehouse, refuse_own_input

__all__ = ["Lake", "ReadOnlyWarehouse", "HadoopFiles", "refuse_own_input", "checkpoint_dir",
           "materialize", "scratch_root"]
