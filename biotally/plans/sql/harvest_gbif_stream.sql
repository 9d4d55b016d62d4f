{{harvest('gbif')}}
