('idigbio', 'gbif', 'obis')
