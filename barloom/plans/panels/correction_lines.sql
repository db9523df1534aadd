-- same as: bar_files_read with bar_files as correction_files
