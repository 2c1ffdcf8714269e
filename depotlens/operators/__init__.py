"""DataFrame -> DataFrame operators of the control tower and the dataset analyzer."""
