from boreline.cli import main

main()
