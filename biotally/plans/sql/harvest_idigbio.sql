{{harvest('idigbio')}}
