CASE source WHEN 'idigbio' THEN '/dwc:occurrenceID' WHEN 'gbif' THEN '/key' ELSE '/id' END
