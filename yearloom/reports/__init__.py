"""Reports on delivered files and on the long ``year, label, figure`` rows of any dataset."""
