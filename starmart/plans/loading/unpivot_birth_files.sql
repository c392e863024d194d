FROM wide_cells
